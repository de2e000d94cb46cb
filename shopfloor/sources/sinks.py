"""Writes with the guarantees the jobs need on plain Parquet folders.

* ``replace_partitions``: rewrite only the partitions present in the batch
  (a rerun of a day replaces that day).
* ``append_new``: append rows whose key is not stored yet, so a rerun or a
  replayed micro-batch appends nothing twice.
* ``publish`` / ``published``: versioned snapshots.  A version is written to
  its own folder first and becomes visible only when its marker file is
  written, so readers never see a half-written snapshot.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a marker) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def add_marker(spark: SparkSession, path: str, text: str) -> None:
    """Make the file ``path`` appear with its whole text at once; an existing one is an error."""
    part = f"{path}.{uuid.uuid4().hex}"
    write_text_file(spark, part, text)
    fs, source = _fs(spark, part)
    target = _fs(spark, path)[1]
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} was written by another run")


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions that ``df`` holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, key: list[str], partition_cols: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not stored at ``path`` yet.

    The keys are checked against what is already committed, so rerunning a
    batch (or replaying a micro-batch) appends nothing twice.
    """
    spark = df.sparkSession
    stored = read_or_empty(spark, path, df.schema)
    fresh = df.join(stored.select(*key), key, "left_anti")
    w = fresh.write.mode("append")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def publish(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as a new version under ``root`` and mark it as the current one.

    Every call writes to a folder of its own, so the version that readers use
    stays whole until the marker names the new one.
    """
    spark = df.sparkSession
    version = f"{version}-{uuid.uuid4().hex[:12]}"
    target = os.path.join(root, f"v={version}")
    df.write.mode("overwrite").parquet(target)
    write_text_file(spark, os.path.join(root, MARKER), version)
    return target


def published(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """The current published version under ``root``, or None."""
    version = read_text_file(spark, os.path.join(root, MARKER))
    if version is None:
        return None
    return spark.read.schema(schema).parquet(os.path.join(root, f"v={version.strip()}"))


def marked_versions(spark: SparkSession, folder: str) -> list[str]:
    """Texts of the markers in ``folder`` that ``add_marker`` completed, by file name (digits only)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(p))
    return [read_text_file(spark, f"{folder}/{name}") for name in names if name.isdigit()]


def newest_version(spark: SparkSession, path: str, prefix: str = "batch=") -> int | None:
    """The largest numeric ``<prefix><n>`` sub-folder of ``path``, by listing it."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            found.append(int(name[len(prefix):]))
    return max(found) if found else None
