"""Working tables and files of the corpus jobs, below the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name that no other run uses, on storage that every executor reaches."""
    return job_dir(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table and read again.

    Later steps then read finished files: a lost executor costs at most the
    running tasks, and nothing upstream is computed a second time.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
