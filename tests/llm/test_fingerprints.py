"""Fingerprints: entropies against a plain count, and what edits do to the likeness of texts (all texts are made up)."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from shopfloor.llm import fingerprints as fp


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(words))


@pytest.mark.parametrize("text", ["", "short", "x" * 40, "ab" * 30 + "é" * 20, made_up_text(1, 60)])
def test_entropy_of_every_window_equals_a_plain_count(text):
    data = text.encode()
    want = []
    for at in range(len(data) - fp.WINDOW + 1):
        shares = [n / fp.WINDOW for n in Counter(data[at:at + fp.WINDOW]).values()]
        want.append(-sum(p * math.log2(p) for p in shares) / math.log2(fp.WINDOW) * fp.LEVELS)
    got = fp.entropy_levels(np.frombuffer(data, np.uint8))
    assert len(got) == len(want) and (abs(got - np.array(want)) <= 0.501).all()


def test_features_are_the_rarest_window_of_each_run():
    text, ranks = made_up_text(2, 80).encode(), np.array(random.Random(3).sample(range(fp.LEVELS + 1), fp.LEVELS + 1))
    levels = fp.entropy_levels(np.frombuffer(text, np.uint8))
    rank = [ranks[v] if v >= fp.PLAIN else fp.LEVELS + 1 for v in levels]
    places = sorted({min(range(at, at + fp.RUN), key=lambda k: (rank[k], k)) for at in range(len(rank) - fp.RUN + 1)})
    assert fp.features(text, ranks) == list(dict.fromkeys(text[k:k + fp.WINDOW] for k in places if rank[k] <= fp.LEVELS))


def test_likeness_follows_the_shared_part(spark):
    texts = [made_up_text(seed, n) for seed, n in ((1, 60), (2, 300), (3, 9000))]
    rows = [(i, t, t[:len(t) // 2] + made_up_text(i + 10, 9000)[:len(t) // 2], made_up_text(i + 20, 400)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    made = fp.with_fingerprints(df, {"one": "text", "two": "edited", "three": "other"}, fp.level_ranks(df),
                                {"a": ("one", "two"), "b": ("two", "one"), "c": ("one", "three")})
    for row in made.select("a", "b", "c").collect():
        assert 0.3 < row[0] < 0.75 and abs(row[0] - row[1]) < 0.2 and row[2] < 0.1


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b"), (5, "-" * 5000), (6, "-" * 5000), (7, "\u0000 \U0001f600" * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as fingerprint", "1 as text2")
    made = fp.with_fingerprints(df, {"fingerprint": "text"}, fp.level_ranks(df))
    assert made.columns == df.columns
    got = [r.fingerprint for r in made.collect()]
    assert got[0] == got[1] != got[2] == got[3] != got[4] and got[5] == got[6] and len(set(got)) == 5
    assert [fp.compare(got[0], g) for g in got] == [1, 1, 0, 0, 0, 0, 0, 0]
    none = df.where("false")
    assert fp.with_fingerprints(none, {"fingerprint": "text"}, fp.level_ranks(none)).count() == 0
