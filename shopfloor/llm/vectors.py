"""Near-duplicate vectors of one label, found block by block and confirmed exactly.

Unit vectors at cosine c have squared distance 2 - 2c.  A fixed random rotation
spreads every difference evenly over the dimensions, which are then cut into
blocks.  If two vectors are within the distance, they are within a
proportional part of the squared distance in at least one block; so each block
is joined by range on its own, over a grid of its first two dimensions, and
the pairs found are confirmed on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import Forest, connected_components, in_tiles
from .storage import stored

BLOCKS = 4
TILE_ROWS = 1500


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def block_slices(size: int) -> list[slice]:
    """At most ``BLOCKS`` slices that cover ``size`` dimensions."""
    cuts = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def radius(block: slice, size: int, cosine: float) -> float:
    """The block's part of the distance; a little more, for rounding."""
    return float(np.sqrt((2 - 2 * cosine) * (block.stop - block.start) / size) + 1e-5)


def usable(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector in double precision; None if it is missing, zero or has missing or non-finite parts."""
    if vector is None or not len(vector):
        return None
    v = np.asarray(vector, np.float64)
    return v if np.isfinite(v).all() and v.any() else None


def cells(cosine: float):
    """A row for each block and each grid cell that lies within half the block's radius of the vector."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vec_id, label, vector in zip(batch.vec_id, batch.label, batch.embedding):
                v = usable(vector)
                if v is None:
                    continue
                v = v / np.abs(v).max()  # lengths beyond the range of squares
                v /= np.linalg.norm(v)
                turned = (v @ rotation(len(v))).astype("<f4")
                for number, block in enumerate(block_slices(len(v))):
                    r = radius(block, len(v), cosine)
                    near = [range(int(np.floor((x - r / 2) / (2 * r))), int(np.floor((x + r / 2) / (2 * r))) + 1)
                            for x in turned[block][:2].astype(float)]
                    for cell in product(*near):
                        out.append((label, len(v), number, *cell[:1], cell[1] if len(cell) > 1 else 0, vec_id,
                                    v.astype("<f8").tobytes(), turned.tobytes()))
            yield pd.DataFrame(out, columns=["label", "size", "block", "x", "y", "vec_id", "unit", "turned"])
    return run


def pairs_of_tile(cosine: float):
    """Links of one tile: ``n`` counts them by vector, ``a`` and ``b`` connect the linked ones.

    A pair may be near in several blocks and share several cells.  It counts
    in its first near block only, and there in the cell of its midpoint.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        size, number = int(rows["size"].iloc[0]), int(rows.block.iloc[0])
        blocks = block_slices(size)
        ids, part = rows.vec_id.to_numpy(), rows.part.to_numpy()
        unit = np.frombuffer(b"".join(rows.unit), "<f8").reshape(-1, size)
        turned = np.frombuffer(b"".join(rows.turned), "<f4").reshape(-1, size).astype(np.float64)
        low, high = np.flatnonzero(part == rows.low.iloc[0]), np.flatnonzero(part == rows.high.iloc[0])
        a, b = turned[low][:, blocks[number]], turned[high][:, blocks[number]]
        squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        i, j = np.nonzero(squares <= radius(blocks[number], size, cosine) ** 2 + 1e-9)
        i, j = low[i], high[j]
        if rows.low.iloc[0] == rows.high.iloc[0]:
            i, j = i[i < j], j[i < j]
        linked = np.zeros(len(i), bool)
        cell = rows[["x", "y"]].iloc[0].to_numpy()
        for at in range(0, len(i), 100_000):
            p, q = i[at:at + 100_000], j[at:at + 100_000]
            ok = np.einsum("ij,ij->i", unit[p], unit[q]) >= cosine
            p, q = p[ok], q[ok]
            apart = np.square(turned[p] - turned[q])
            first = np.full(len(p), -1)
            for k in reversed(range(len(blocks))):
                first[apart[:, blocks[k]].sum(1) <= radius(blocks[k], size, cosine) ** 2] = k
            r = radius(blocks[number], size, cosine)
            middle = np.floor((turned[p][:, blocks[number]][:, :2] + turned[q][:, blocks[number]][:, :2]) / (4 * r))
            here = (first == number) & (middle == cell[:middle.shape[1]]).all(1)
            linked[np.flatnonzero(ok)[here] + at] = True
        i, j = i[linked], j[linked]
        forest = Forest(ids)
        forest.link(i, j)
        a, b = forest.edges()
        n = np.bincount(np.concatenate([i, j]), minlength=len(ids))
        return pd.concat([pd.DataFrame({"a": ids[n > 0], "b": ids[n > 0], "n": n[n > 0]}),
                          pd.DataFrame({"a": a, "b": b, "n": 0})])
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row (``vec_id``, ``embedding``, ``label``).

    Links join vectors of equal label and length whose cosine is at least
    ``cosine``.  A vector without label, or that is null, empty, zero or holds
    null or non-finite parts, has none.  Of rows that repeat a ``vec_id``, the
    one with the smallest (label, embedding) counts, for all of them.  A row
    without ``vec_id`` has no links and no component, and is kept.
    """
    one = (vectors.where("vec_id is not null and label is not null and embedding is not null")
           .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("v"))
           .select("vec_id", F.xxhash64("v.label").alias("label"), "v.embedding"))
    dealt = one.mapInPandas(cells(cosine), "label long, size int, block int, x int, y int, vec_id long, "
                                           "unit binary, turned binary")
    by = ["label", "size", "block", "x", "y"]
    found = stored(in_tiles(dealt, by, "vec_id", TILE_ROWS).groupBy(*by, "low", "high")
                   .applyInPandas(pairs_of_tile(cosine), "a long, b long, n long"), "vector-links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(found.where("n = 0").select("a", "b"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(counts, "vec_id", "left")
            .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
