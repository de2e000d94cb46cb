"""Joins of half-open intervals [start, end) within a key, for any mix of short and long ones.

Two intervals overlap exactly if the later start lies in the other interval, so
every pair is found once by looking up starts.  An interval is filed under time
buckets about as wide as itself, at most two of them (more only above the widest);
a start is looked up in its bucket of every width.  So a very long interval costs no
more rows than a short one, one busy key is spread over its buckets, and the
candidates of a bucket mostly are overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bucket widths in microseconds: 15 minutes, then 16 times as wide each: 4 hours, 3 days, 43 days, 2 years, 30 years.
WIDTHS = [900_000_000 * 16 ** k for k in range(6)]


def _bucket(us: Column, width: int) -> Column:
    return F.floor(us / F.lit(width)).cast("long")


def _filed(df: DataFrame, start: str, end: str) -> DataFrame:
    """``df`` with the buckets that each interval touches (``_width``, ``_bucket``)."""
    lo, hi = F.unix_micros(start), F.unix_micros(end)

    def buckets(k: int) -> Column:
        return F.transform(F.sequence(_bucket(lo, WIDTHS[k]), _bucket(hi - 1, WIDTHS[k])),
                           lambda b: F.struct(F.lit(k).alias("_width"), b.alias("_bucket")))

    of = F.when(hi - lo <= WIDTHS[0], buckets(0))
    for k in range(1, len(WIDTHS) - 1):
        of = of.when(hi - lo <= WIDTHS[k], buckets(k))
    return df.withColumn("_at", F.explode(of.otherwise(buckets(len(WIDTHS) - 1)))).select("*", "_at.*").drop("_at")


def _looked_up(df: DataFrame, at: str) -> DataFrame:
    """``df`` once for each width, with the bucket that ``at`` lies in."""
    us = F.unix_micros(at)
    places = [F.struct(F.lit(k).alias("_width"), _bucket(us, width).alias("_bucket")) for k, width in enumerate(WIDTHS)]
    return df.withColumn("_at", F.explode(F.array(*places))).select("*", "_at.*").drop("_at")


def overlaps(left: DataFrame, right: DataFrame, by: str) -> DataFrame:
    """Pairs of a ``left`` and a ``right`` interval that share time, each once.

    Both frames have ``by``, ``start``, ``end`` and any other columns.  The result
    has ``by``, the shared ``start`` and ``end``, and the two rows as structs
    ``left`` and ``right``.  A null key or end overlaps nothing, nor does an
    interval that doesn't last.
    """
    def rows(df: DataFrame, name: str) -> DataFrame:
        lasting = df.where(F.col(by).isNotNull() & (F.col("end") > F.col("start")))
        return lasting.select(F.col(by), F.struct(*df.columns).alias(name), F.col("start").alias(f"_{name}_start"), F.col("end").alias(f"_{name}_end"))

    one, two, keys = rows(left, "left"), rows(right, "right"), [by, "_width", "_bucket"]
    later_right = _filed(one, "_left_start", "_left_end").join(_looked_up(two, "_right_start"), keys) \
        .where("_right_start >= _left_start and _right_start < _left_end")
    later_left = _filed(two, "_right_start", "_right_end").join(_looked_up(one, "_left_start"), keys) \
        .where("_left_start > _right_start and _left_start < _right_end")
    return later_right.unionByName(later_left).select(
        by, F.greatest("_left_start", "_right_start").alias("start"), F.least("_left_end", "_right_end").alias("end"), "left", "right")


def gaps(df: DataFrame, start: str, end: str, covers: str) -> DataFrame:
    """The stretches of each interval of ``df`` that none of ``covers`` covers, as ``start`` and ``end``.

    ``covers`` is an array of structs with ``start`` and ``end``; null covers nothing.
    """
    none = F.array().cast("array<struct<start: timestamp, end: timestamp>>")
    cover = F.array_sort(F.transform(F.coalesce(covers, none), lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"))))
    begin = F.struct(none.alias("free"), F.col(start).alias("reached"))

    def step(state: Column, c: Column) -> Column:
        free = F.when(c["start"] > state["reached"],
                      F.concat(state["free"], F.array(F.struct(state["reached"].alias("start"), c["start"].alias("end"))))).otherwise(state["free"])
        return F.struct(free.alias("free"), F.greatest(state["reached"], c["end"]).alias("reached"))

    def close(state: Column) -> Column:
        last = F.array(F.struct(state["reached"].alias("start"), F.col(end).alias("end")))
        return F.when(state["reached"] < F.col(end), F.concat(state["free"], last)).otherwise(state["free"])

    kept = [c for c in df.columns if c not in (start, end, covers)]
    return df.withColumn("_free", F.explode(F.aggregate(cover, begin, step, close))).select(*kept, F.col("_free.start").alias(start), F.col("_free.end").alias(end))
