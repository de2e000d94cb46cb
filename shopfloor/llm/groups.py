"""Groups of linked rows: smallest id reachable, and comparisons in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Size of the bitmap that marks ids before a join: 4 MB.
BITS = 1 << 25


class Forest:
    """Union-find over the rows of one task; ``edges`` spans each group with its smallest id."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.at = np.unique(ids, return_inverse=True)
        self.root = np.arange(len(self.ids))

    def link(self, rows: np.ndarray, others: np.ndarray) -> None:
        """Join the groups of ``rows[i]`` and ``others[i]`` for every i."""
        a, b = self.root[self.at[rows]], self.root[self.at[others]]
        apart = a != b
        if not apart.any():
            return
        root = self.root
        for x, y in np.unique(np.stack([a[apart], b[apart]], 1), axis=0).tolist():
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (root[root] != root).any():
            root[:] = root[root]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """(id, smallest id of its group) for every id that isn't the smallest itself."""
        inner = np.flatnonzero(self.root != np.arange(len(self.root)))
        return self.ids[inner], self.ids[self.root[inner]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``id``, ``component`` (smallest id reachable) for every id in ``edges`` (``a``, ``b`` long).

    Alternates two steps that hang each node's neighbours on the smallest of
    them, until nothing changes; the number of steps grows with the logarithm
    of the longest chain.  Every step is stored, so the plan stays short.
    """
    def lowest(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("low"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a <> b").distinct(), "links")
    seen = state(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = lowest(larger)
        links = stored(
            larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = state(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def perhaps_among(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among ``ids`` (``id``), and few others.

    The ids are marked in a bitmap of ``BITS`` bits by hash.  Its size is the
    same for any input, so it is broadcast, and a following join shuffles few
    rows that have no partner.
    """
    def place(name: str, sql: str) -> Column:
        return F.expr(f"pmod(xxhash64({name}), {BITS}) {sql} 32768")

    bitmaps = (ids.select(place("id", "div").alias("_page"), place("id", "%").alias("_bit"))
               .groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bitmap")))
    byte = F.expr("cast(conv(hex(substring(_bitmap, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)")
    return (df.withColumns({"_page": place(column, "div"), "_bit": place(column, "%")})
            .join(F.broadcast(bitmaps), "_page")
            .where(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0).select(*df.columns))


def in_tiles(df: DataFrame, by: Sequence[str], row_id: str, rows: int) -> DataFrame:
    """Deal each group of two rows or more to tiles so that any two of its rows meet in one.

    A group is cut into parts of about ``rows`` rows (by hash of ``row_id``);
    tile (``low``, ``high``) holds two parts, or one when both are equal.  So a
    task never holds more than two parts, however large the group.
    """
    sizes = df.groupBy(*by).agg(F.ceil(F.count("*") / rows).cast("int").alias("_parts"), F.count("*").alias("_rows"))
    part = F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int")
    return (df.join(sizes.where("_rows > 1"), list(by))
            .withColumn("part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")})
            .drop("_parts", "_rows", "_other"))
