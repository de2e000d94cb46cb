"""Run one named job over a tables folder and write its result as Parquet.

    python -m shopfloor task_queue /data/plant /data/out/task_queue [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect

from . import queries
from .session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(queries).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == queries.__name__
                  and list(inspect.signature(f).parameters) == ["spark", "base"])


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m shopfloor", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=job_names())
    p.add_argument("tables", help="folder holding the plant's tables")
    p.add_argument("output", help="where to write the job's result (Parquet, overwritten)")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = p.parse_args(argv)
    spark = build_session(args.master, app=f"shopfloor-{args.job}")
    getattr(queries, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
