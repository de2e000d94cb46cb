"""Ranked search for words over all documents, with an index in strata of equal length.

A document's score adds, over a query's terms, a weight for the term's rarity
times an impact that depends on the term's count in the document and on the
document's normaliser ``m`` (its length relative to the mean).  So documents
are sorted by ``m``: within a stratum of equal ``m``, a term's postings are
grouped by count, and each group has one impact.  The highest impact of each
term bounds what a stratum's documents can score; strata are visited from the
highest bound down, until none can reach the ``k`` best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Queries are searched in blocks of about this many bytes; each block reads the documents once.
BLOCK_BYTES = 4 << 20

#: Every byte of UTF-8 text to itself, A-Z to a-z, and other ASCII than letters and digits to a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """A term's weight, from the number of documents with terms and of those that hold this one."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and for the terms in ``numbers`` their number and count."""
    kind = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    width = max(len(numbers), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = numbers.get
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                sizes, found, lengths = [], [], []
                for text in some.column("text"):
                    words = terms(text.as_py())
                    known = [k for k in map(find, words) if k is not None]
                    sizes.append(len(words))
                    found += known
                    lengths.append(len(known))
                key = np.repeat(np.arange(len(sizes)), lengths) * width + np.array(found, np.int64)
                key, counts = np.unique(key, return_counts=True)
                starts = pa.array(np.searchsorted(key, np.arange(len(sizes) + 1) * width).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(starts, pa.array((key % width).astype(np.int32))),
                    pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int32)))], schema=kind)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>"))


class Strata:
    """Index of documents that are sorted by ``m``: postings by term, stratum and count."""

    def __init__(self, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        _, first, self.stratum = np.unique(m, return_index=True, return_inverse=True)
        self.m, self.n_strata, self.sizes = m, len(first), np.diff(np.append(first, len(m)))
        doc = np.repeat(np.arange(len(m)), np.diff(starts))
        order = np.lexsort((counts, self.stratum[doc], terms))
        self.doc, terms, counts = doc[order], terms[order], counts[order].astype(np.int64)
        cell = terms.astype(np.int64) * self.n_strata + self.stratum[self.doc]
        # One impact for each count of a term in a stratum, given to all its postings.
        new = np.append(True, (np.diff(cell) != 0) | (np.diff(counts) != 0))[:len(cell)]
        tf, of = counts[new], self.m[self.doc[new]]
        self.impact = (1_000_000_000 * tf // (1000 * tf + 20 * of))[np.cumsum(new) - 1]
        self.bounds = np.searchsorted(cell, np.arange(n_terms * self.n_strata + 1)).reshape(-1)
        # Counts ascend within a cell, so its last posting has the highest impact.
        last = self.bounds[1:] - 1
        filled = self.bounds[1:] > self.bounds[:-1]
        self.highest = np.where(filled, self.impact[last] if len(cell) else 0, 0).reshape(n_terms, self.n_strata)

    def scores(self, terms: np.ndarray, weights: np.ndarray, strata: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in these strata that hold a term, and their scores."""
        cells = (terms[:, None] * self.n_strata + strata).ravel()
        starts, sizes = self.bounds[cells], self.bounds[cells + 1] - self.bounds[cells]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        total = np.zeros(len(self.m), np.int64)
        np.add.at(total, self.doc[at], self.impact[at] * np.repeat(np.repeat(weights, len(strata)), sizes))
        found = np.flatnonzero(total)
        return found, total[found]

    def best(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int,
             known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best of ``known`` and these documents; equal scores by ascending id."""
        reach = weights @ self.highest[terms]
        order = np.argsort(-reach, kind="stable")
        order = order[reach[order] > 0]
        while len(order):
            lowest = known[1][-1] if len(known[0]) == k else 1
            order = order[reach[order] >= lowest]
            # As many strata as are needed for k documents; then twice as many documents each time.
            some = int(np.searchsorted(np.cumsum(self.sizes[order]), max(k, 2 * len(known[0])))) + 1
            found, scores = self.scores(terms, weights, order[:some])
            order = order[some:]
            enough = scores >= lowest
            known = top(np.append(known[0], ids[found[enough]]), np.append(known[1], scores[enough]), k)
        return known


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        among = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[among], scores[among]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """``query``, ``doc_id``, ``score``: the best documents of each part of the index."""
    numbers = {term: n for n, term in enumerate(sorted({t for _, words in queries for t in words}))}
    # Counts are stored, so that texts are read once for all statistics and the index.
    counted = stored(count_terms(docs, numbers).where("n > 0"), "term-counts")
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # One row for each of the queries' terms, so no more than the block of queries has.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    wanted = [(name, np.array([numbers[t] for t in words], np.int64),
               np.array([weight(total.docs, holding.get(numbers[t], 0)) for t in words], np.int64)) for name, words in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
        for batch in batches:
            held = batch.column("terms")
            part = Strata(batch.column("m").to_numpy(), held.offsets.to_numpy() - held.offsets[0].as_py(), held.flatten().to_numpy(),
                          batch.column("counts").flatten().to_numpy(), len(numbers))
            ids = batch.column("doc_id").to_numpy()
            best = [part.best(words, weights, ids, k, known) for (_, words, weights), known in zip(wanted, best)]
        for (name, _, _), (ids, scores) in zip(wanted, best):
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                             names=["query", "doc_id", "score"])

    m = F.expr(f"50 + (50 * n * {total.docs}L) div {max(total.terms, 1)}L")
    return (counted.where("doc_id is not null and size(terms) > 0").select("doc_id", m.alias("m"), "terms", "counts")
            .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id")
            .mapInArrow(run, "query long, doc_id long, score long"))


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best documents (all, if fewer) for each query.

    ``queries`` has ``item_id`` and ``text``; each of its rows is a query of its
    own, also if it repeats another.  Documents score above 0 or aren't
    returned.  A null or empty text has no terms: such a query finds nothing, and
    such a document is found by none and isn't counted.  Rows without
    ``doc_id`` count, but can't be named and aren't returned; rows that repeat
    one are ranked each.
    """
    rows = stored(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", F.col("text").cast("binary").alias("text")), "queries")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        some = rows.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        part = _search(docs, [(r["query"], sorted(set(terms(r["text"])))) for r in some], k)
        found = part if found is None else found.unionByName(part)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .join(rows.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))
