"""Ranked search against plain scoring of every document (all texts are made up)."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shopfloor.llm import ranked_search

WORDS = ["the", "Of", "né", "x1", "Ärger", "ärger", "tail", "rare", "fold", "日本", "b", "c", "d", "e", "f"]


def plain(docs, queries, k):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in found]

    held = [(name, Counter(terms(text))) for name, text in docs]
    held = [(name, c, sum(c.values())) for name, c in held if c]
    total, length, df = len(held), sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for name, c, n in held:
            m = 50 + 50 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0 and name is not None:
                scores.append((-score, name))
        out += [(item, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, queries, k):
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 as m", "0 as n", "'x' as terms", "1 as score")
    q = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "'x' as query")
    return sorted(map(tuple, ranked_search.search(d, q, k).collect()), key=str)


@pytest.mark.parametrize("block", [ranked_search.BLOCK_BYTES, 60])
def test_ranks_equal_plain_scoring(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    rng = random.Random(5)
    text = lambda n: "-".join(rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=n))
    docs = [(k, text(rng.choice([1, 2, 3, 8, 8, 8, 40, 300]))) for k in range(400)]
    docs += [(900 + k, "rare tail, rare tail") for k in range(9)] + [(3, "again né"), (None, "rare"), (801, None), (802, ""), (803, "?! ..")]
    queries = [(1, "Rare TAIL"), (1, "the of né x1"), (2, "ÄRGER ärger"), (3, "absent"), (4, None), (5, ""), (None, "日本 fold fold"), (7, text(30))]
    assert found(spark, docs, queries, 7) == plain(docs, queries, 7)


def test_nothing_to_search(spark):
    assert found(spark, [], [(1, "a")], 5) == found(spark, [(1, "a")], [], 5) == found(spark, [(1, None)], [(1, "a")], 5) == []
