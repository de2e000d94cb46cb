"""Move a plant from the older five-table layout to the current schema.

The older layout names some columns differently, keeps hours as floating-point
numbers and times as local wall-clock times, and lacks many columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import schemas, sinks
from ..sources.conform import RENAMES, conform_table

TABLES = ["employee", "op_group", "job", "job_operation", "time_ledger"]


def lost_values(old: DataFrame, name: str, as_of: str, source_tz: str) -> dict[str, int]:
    """Values of ``old`` that the current schema can't hold: their number by column, if any."""
    kept = F.struct(*old.columns).alias("_old")
    both = conform_table(old.select("*", kept), name, as_of, source_tz, "_old")
    present = {RENAMES.get(name, {}).get(c.lower(), c.lower()): c for c in old.columns}
    counts = both.agg(*[F.count_if(F.col(f"_old.`{c}`").isNotNull() & F.col(new).isNull()).alias(new)
                        for new, c in present.items() if new in schemas.TABLES[name].fieldNames()]).first().asDict()
    return {column: n for column, n in counts.items() if n}


def migrate(old: dict[str, DataFrame], root: str, as_of: str, source_tz: str) -> str:
    """Write all five tables in the current schema, and name their folder in ``root``'s marker once all are whole.

    Nothing is written if a value would be lost.  Returns the folder, which reads like any folder of tables.
    """
    spark = next(iter(old.values())).sparkSession
    if lost := {name: found for name in TABLES if (found := lost_values(old[name], name, as_of, source_tz))}:
        raise ValueError(f"values that the current schema can't hold, by table and column: {lost}")
    version = uuid.uuid4().hex
    for name in TABLES:
        conform_table(old[name], name, as_of, source_tz).write.parquet(f"{root}/{version}/{name}")
    sinks.write_text_file(spark, f"{root}/{sinks.MARKER}", version)
    return f"{root}/{version}"
