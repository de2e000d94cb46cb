"""Typed scans of the ERP tables, the ledger, report bodies and terminal events."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLES
from .sinks import exists


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<name>.parquet`` (file or folder), else the folder ``<name>``."""
    single = os.path.join(base, f"{name}.parquet")
    return single if exists(spark, single) else os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference, pushdown kept)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(spark, base, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict,
                    partition_column: str | None = None, lower: int = 0,
                    upper: int = 0, partitions: int = 1) -> DataFrame:
    """Scan a table from an ERP database over JDBC, cast to the declared schema.

    With ``partition_column`` the read is split into ``partitions`` range
    queries, so a large ledger is fetched in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    lower_cols = {c.lower(): c for c in df.columns}
    return df.select([
        df[lower_cols[f.name.lower()]].cast(f.dataType).alias(f.name)
        if f.name.lower() in lower_cols else
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in TABLES[name].fields
    ])


@dataclass
class Erp:
    """Lazy bundle of the shop-floor tables under one folder."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Erp":
        """A copy of the bundle in which ``name`` is replaced by ``df``."""
        other = Erp(self.spark, self.base, dict(self._cache))
        other._cache[name] = df
        return other


def load(spark: SparkSession, base: str) -> Erp:
    return Erp(spark, base)
