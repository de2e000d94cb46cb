"""Bulk loads of master rows: accepted rows become the new table version,
rejected rows go to a quarantine folder with their reason."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import sinks


def publish_load(checked: DataFrame, root: str, version: str) -> DataFrame:
    """Write a checked load: accepted rows as a new published table version and
    the rest to ``root/quarantine``.  Accepted plus quarantined equals input.
    Every call writes folders of its own, so the version in use stays whole until
    the marker names the new one.  Returns the stored outcome of every incoming row."""
    spark = checked.sparkSession
    version = f"{version}-{uuid.uuid4().hex[:12]}"
    stage = os.path.join(root, "checked", f"v={version}")
    checked.write.mode("overwrite").parquet(stage)
    stored = spark.read.parquet(stage)
    table_cols = [c for c in stored.columns if c not in ("accepted", "reject_reason")]
    stored.where(F.col("accepted")).select(*table_cols) \
        .write.mode("overwrite").parquet(os.path.join(root, "table", f"v={version}"))
    stored.where(~F.col("accepted")).write.mode("overwrite") \
        .parquet(os.path.join(root, "quarantine", f"v={version}"))
    sinks.write_text_file(spark, os.path.join(root, sinks.MARKER), version)
    return stored
