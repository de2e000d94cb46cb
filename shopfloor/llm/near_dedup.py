"""Near-duplicate documents: signatures joined within a Hamming distance, links confirmed on whole texts.

A document is the set of its shingles (runs of ``SHINGLE`` words).  Its
signature holds, for ``POSITIONS`` hash functions, 16 bits of the smallest hash
of the set; two signatures differ in about (1 - similarity) of the positions.

The signatures are cut into ``CHUNKS`` chunks.  If two of them differ in at
most 2 * CHUNKS - 1 positions, some chunk differs in one position at most.  So
each chunk is stored once for every position left out, and all pairs within
that distance share a key.  Near signatures form clusters; inside a cluster,
links are decided on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import Forest, connected_components, in_tiles, perhaps_among
from .storage import stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
POSITIONS, CHUNKS = 60, 12
CHUNK = POSITIONS // CHUNKS
#: Pairs up to 2 * CHUNKS - 1 = 23 are found for certain, those up to 27 nearly always. At
#: similarity 0.8 the mean distance is 12 with a deviation of 3.1, so 27 leaves out about one in a million.
MAX_DISTANCE = 27
TILE_ROWS = 500

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_MULTIPLIERS = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
KEY_MULTIPLIERS = _random.integers(1, 2**63, (CHUNKS, CHUNK), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; A-Z count as lower case.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    found = WORDS.findall((text or "").translate(LOWER))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    runs = min(words, len(found))
    if not runs:
        return hashes
    n = len(hashes) - runs + 1
    total = np.full(n, runs, np.uint64)
    for i in range(runs):
        total += hashes[i:i + n] * WORD_MULTIPLIERS[i]
    return np.unique(total)


def signature(found: np.ndarray) -> bytes:
    low = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 4096):
        low = np.minimum(low, (found[i:i + 4096, None] * MULTIPLIERS).min(0))
    return ((low >> np.uint64(16)) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def sign(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch.text]
            yield pd.DataFrame({
                "doc_id": batch.doc_id, "n_shingles": [len(s) for s in sets],
                "content": [hashlib.md5(s.tobytes()).digest() for s in sets],
                "signature": [signature(s) for s in sets]})
    return run


def chunk_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One key for each chunk and each position left out of it."""
    for batch in batches:
        if not len(batch):
            continue
        chunks = np.frombuffer(b"".join(batch.signature), "<u2").reshape(-1, CHUNKS, CHUNK)
        terms = (chunks.astype(np.uint64) + np.uint64(1)) * KEY_MULTIPLIERS
        keys = terms.sum(2, dtype=np.uint64)[:, :, None] - terms
        yield pd.DataFrame({"key": keys.reshape(-1).view(np.int64), "id": np.repeat(batch.id.to_numpy(), POSITIONS)})


def near_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges that connect the rows of each tile whose signatures are near; rows come sorted by tile."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(rows):
            continue
        last = rows[["key", "low", "high"]].iloc[-1]
        open_ = ((rows.key == last.key) & (rows.low == last.low) & (rows.high == last.high)).to_numpy()
        yield near_edges(rows[~open_])
        held = rows[open_]
    if held is not None:
        yield near_edges(held)


def near_edges(rows: pd.DataFrame) -> pd.DataFrame:
    forest = Forest(rows.id.to_numpy())
    if len(rows):
        signs = np.frombuffer(b"".join(rows.signature), "<u2").reshape(-1, POSITIONS)
        tile = rows.groupby(["key", "low", "high"], sort=False).ngroup().to_numpy()
        for step in range(1, len(rows)):
            same = np.flatnonzero(tile[:-step] == tile[step:])
            if not len(same):
                break
            near = (signs[same] != signs[same + step]).sum(1) <= MAX_DISTANCE
            forest.link(same[near], same[near] + step)
    a, b = forest.edges()
    return pd.DataFrame({"a": a, "b": b})


def confirmed(words: int, percent: int):
    """Edges that connect the documents of one tile that are linked on their full sets."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(t, words) for t in rows.text]
        # An id can also name a text without words, which is linked with nothing.
        rows, sets = rows[[len(s) > 0 for s in sets]], [s for s in sets if len(s)]
        if not sets:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        forest, left = Forest(rows.id.to_numpy()), np.arange(len(rows))
        marked = np.zeros(codes.max(initial=0) + 1, np.int64)
        while len(left):
            # Spread from one document; each reached one is compared with those not reached yet.
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                x = reached.pop()
                own = codes[bounds[x]:bounds[x + 1]]
                marked[own] = 1
                rest = np.concatenate([codes[bounds[i]:bounds[i + 1]] for i in left])
                starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
                common = np.add.reduceat(marked[rest], starts)
                marked[own] = 0
                linked = 100 * common >= percent * (sizes[left] + sizes[x] - common)
                forest.link(np.full(linked.sum(), x), left[linked])
                reached.extend(left[linked])
                left = left[~linked]
        a, b = forest.edges()
        return pd.DataFrame({"a": a, "b": b})
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if 100 * common >= ``percent`` * union of their
    distinct shingles; ``component_id`` is the smallest id reachable over links.
    Documents without words are linked with nothing.  Rows that repeat a
    ``doc_id`` are one document: it has the links of all its texts.  A row
    without ``doc_id`` is linked with nothing, has no component and is kept.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign(words), "doc_id long, n_shingles long, content binary, signature binary"), "signatures")
    # Texts with equal sets are one node of the graph, named by their smallest id.
    nodes = stored(signed.where("doc_id is not null and n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "nodes")
    keys = nodes.select("id", "signature").mapInPandas(chunk_keys, "key long, id long")
    near = (in_tiles(keys, ["key"], "id", 4 * TILE_ROWS).join(nodes.select("id", "signature"), "id")
            .select("key", "low", "high", "id", "signature")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInPandas(near_signatures, "a long, b long"))
    clusters = connected_components(near).withColumnsRenamed({"component": "cluster"})
    named = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = clusters.join(perhaps_among(named, "id", clusters), "id")
    linked = (in_tiles(texts, ["cluster"], "id", TILE_ROWS).select("cluster", "low", "high", "id", "text")
              .groupBy("cluster", "low", "high").applyInPandas(confirmed(words, percent), "a long, b long"))
    # An id may name several texts, and a text may have several ids.
    same = signed.where("n_shingles > 0").join(nodes.select("content", "id"), "content").where("doc_id <> id")
    components = connected_components(linked.unionByName(same.select(F.col("doc_id").alias("a"), F.col("id").alias("b"))))
    return (signed.join(components, signed.doc_id == components.id, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
