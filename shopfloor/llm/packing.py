"""Packing token sequences into windows of fixed length with little padding.

Documents are cut at every full window; what remains of them has lengths from
1 to the window.  Which lengths go together is planned on their histogram
alone: all combinations of up to three lengths that fill a window are
enumerated, non-negative least squares finds how often to repeat each so that
the histogram is used up, and the rounded-off rest is packed greedily, longest
first.  The plan's size depends on the window only; documents are then dealt
to its places by their number among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .tokens import word_encoder

#: Lengths are planned in steps of window / STEPS tokens.
STEPS = 256


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` of every piece of every document.

    ``ids`` are little-endian unsigned 32-bit integers; each document's end
    with ``end_id``.  Pieces hold ``window`` ids, the last one the rest.  A null
    text is empty; so every row gives one piece at least.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), 500):
                some, out = batch.iloc[at:at + 500], []
                for name, ids in zip(some.doc_id, encoder.encode(some.text.tolist())):
                    ids, total = ids + end, len(ids) // 4 + 1
                    out += [(name, start, min(window, total - start), total, ids[4 * start:4 * (start + window)])
                            for start in range(0, total, window)]
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, "doc_id long, start long, length long, doc_tokens long, ids binary"))


def combinations(total: int) -> np.ndarray:
    """Columns of counts by length (1 to ``total``) for all sums of one to three lengths that give ``total``."""
    out = [(total,)] + [(a, total - a) for a in range(1, total // 2 + 1)]
    out += [(a, b, total - a - b) for a in range(1, total // 3 + 1) for b in range(a, (total - a) // 2 + 1)]
    columns = np.zeros((total, len(out)))
    for k, lengths in enumerate(out):
        for n in lengths:
            columns[n - 1, k] += 1
    return columns


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|: columns enter one by one, and leave when they would turn negative."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(6 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        if slope.max() <= tolerance:
            break
        active[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (best <= 0)
            if not below.any():
                x = best
                break
            step = (x[below] / np.maximum(x[below] - best[below], 1e-300)).min()
            x = x + step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def plan(histogram: dict[int, int], steps: int = STEPS) -> pd.DataFrame:
    """Places for all pieces: ``step``, ``first`` and ``until`` (numbers within the step), ``per`` piece count in a
    sequence, ``sequence`` (the first one) and ``slot`` (order in the sequence)."""
    left = np.zeros(steps, np.int64)
    for step, count in histogram.items():
        left[step - 1] = count
    used, places, sequence = np.zeros(steps, np.int64), [], 0

    def lay(counts: dict[int, int], times: int) -> None:
        nonlocal sequence
        for slot, (k, per) in enumerate(sorted(counts.items(), reverse=True)):
            places.append((k + 1, used[k], used[k] + per * times, per, sequence, slot))
            used[k] += per * times
            left[k] -= per * times
        sequence += times

    columns = combinations(steps)
    times = np.floor(non_negative_least_squares(columns, left.astype(float)) + 1e-6).astype(np.int64)
    for column in np.argsort(-times, kind="stable")[:np.count_nonzero(times)]:
        counts = {int(k): int(columns[k, column]) for k in np.flatnonzero(columns[:, column])}
        if n := min(times[column], *(left[k] // per for k, per in counts.items())):
            lay(counts, int(n))
    while left.any():
        room, counts = steps, {}
        while room and len(fits := np.flatnonzero(left[:room])):
            fits = [k for k in fits[::-1] if k not in counts]
            if not fits:
                break
            k = int(fits[0])
            counts[k] = int(min(room // (k + 1), left[k]))
            room -= counts[k] * (k + 1)
        lay(counts, int(min(left[k] // per for k, per in counts.items())))
    return pd.DataFrame(places, columns=["step", "first", "until", "per", "sequence", "slot"]).astype("int64")


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` (``length`` from 1 to ``window``, any other columns) with ``sequence_id`` and ``offset``.

    Sequences are numbered from 0; the pieces of one follow each other without
    gaps from offset 0 and hold at most ``window`` tokens.
    """
    unit = -(-window // STEPS)
    steps = window // unit
    # Pieces are numbered within their length step and the task that made them, in the JVM: Python workers are reused,
    # and a second Python step here would leave the encoder's words in twice as many of them.
    made = stored(pieces.withColumns({
        "_step": F.least(F.ceil(F.col("length") / unit), F.lit(steps)).cast("long"), "_task": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id()}), "pieces")
    numbered = made.withColumn("_nth", F.row_number().over(Window.partitionBy("_step", "_task").orderBy("_row")) - 1)
    tasks = made.groupBy("_step", "_task").agg(F.count("*").alias("_n"))
    # One row for each length step, so at most STEPS.
    histogram = {r["_step"]: r["_n"] for r in tasks.groupBy("_step").agg(F.sum("_n").alias("_n")).collect()}
    places = pieces.sparkSession.createDataFrame(
        plan(histogram, steps).rename(columns=lambda c: f"_{c}"),
        "_step long, _first long, _until long, _per long, _sequence long, _slot long")
    earlier = Window.partitionBy("_step").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("_step", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number_in_step = F.col("_before") + F.col("_nth")
    placed = (numbered.join(before, ["_step", "_task"]).withColumn("_number", number_in_step)
              .join(F.broadcast(places.withColumnRenamed("_step", "_of")),
                    (F.col("_step") == F.col("_of")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_until")))
              .withColumn("sequence_id", F.col("_sequence") + F.expr("(_number - _first) div _per")))
    inside = Window.partitionBy("sequence_id").orderBy("_slot", "_number").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
