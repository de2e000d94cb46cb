"""The manifest's digests, proofs and roots against a plain recursive model, over several rounds of blocks."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from shopfloor.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf_ string, `tree` int, `path` string"


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [None if row[f] is None else str(row[f]) for f in merkle.FIELDS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and each leaf's path."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[k:k + 3] for k in range(0, len(leaves), 3)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1:])), *path] for run, path in zip(runs, above) for k in range(len(run))]


def model(rows) -> set:
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append((row.doc_id is not None, row.doc_id, leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([d for *_, d in sorted(sources[s])]) for s in names]
    root, above = tree([t[0] for t in trees])
    return {(s, n, d, sub, root, digest(*[x for level in path + up for x in level]))
            for s, (sub, paths), up in zip(names, trees, above) for (_, n, d), path in zip(sorted(sources[s]), paths)}


def check(docs):
    leaves = docs.withColumn("leaf", merkle.leaf())
    got = merkle.manifest(leaves).select("row.source", "row.doc_id", "row.leaf", "subroot", "root", merkle.proof(), merkle.fold("row.leaf")).collect()
    assert len(got) == docs.count() and {tuple(r[:6]) for r in got} == model(docs.collect())
    assert all(r[6] == r.root for r in got)


@pytest.mark.parametrize("digits", [1, 2, merkle.DIGITS])
def test_manifest_equals_the_model(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** digits)
    rows = [(k, f"text {k}\n", "en", "hot" if k % 3 else f"s{k % 7}", k, "x", 1, "y") for k in range(60)]
    rows += [(None, None, None, None, None, None, None, None), (None, "", "é", None, 0, "x", 1, "y"), (7, "again", "en", "hot", 5, "x", 1, "y"),
             (90, "alone", "en", "é", 5, "x", 1, "y")]
    check(spark.createDataFrame(rows, DOCS))


def test_small_manifests(spark):
    one = spark.createDataFrame([(1, "only", "en", "s", 4, "x", 1, "y")], DOCS)
    check(one)
    assert merkle.manifest(one.where("false").withColumn("leaf", merkle.leaf())).count() == 0


def test_changed_text_misses_the_root(spark):
    docs = spark.createDataFrame([(k, f"a\nb{k}", "en", "s", 4, "x", 1, "y") for k in range(5)], DOCS)
    docs = docs.selectExpr("*", "if(doc_id = 3, replace(text, '\n', ''), text) as found")
    leaves = docs.select("doc_id", "source", merkle.leaf().alias("leaf"), merkle.leaf("found").alias("found"))
    got = merkle.manifest(leaves).where(merkle.fold("row.found") != merkle.manifest(leaves).first().root).collect()
    assert [r.row.doc_id for r in got] == [3]
