"""Session settings the jobs rely on, and where jobs keep their working files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "shopfloor",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session configured for the shop-floor jobs.

    UTC session zone (all stored times are UTC), adaptive execution with skew
    splitting, Arrow for the pandas steps, and no web UI.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ansi.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone: dates, times of day and windows are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and default outputs
    below it, so every executor must reach it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        # In local mode every task runs in this process, so a folder of this machine is shared.
        if not spark.sparkContext.master.startswith(("local[", "local ")) and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="shopfloor-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared working folder for one job's outputs."""
    base = shared_dir(spark)
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])


def ship_by_value(*modules) -> None:
    """Serialise functions of these modules by value in Python UDFs.

    Executors then need no installed copy of this package: the per-device
    fold code travels inside the task, as a zipped ``--py-files`` would.
    """
    from pyspark import cloudpickle

    for m in modules:
        try:
            cloudpickle.register_pickle_by_value(m)
        except ValueError:
            pass
