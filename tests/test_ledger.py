"""Conformed job lists equal a plain shortest segmentation over the job keys."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shopfloor import queries


def shortest_split(text: str, keys: set[str]) -> list[str] | None:
    """Fewest '-'-separated pieces that are all keys (ties: earliest, shortest first piece)."""
    toks = text.split("-")
    m = len(toks)
    best = [None] * (m + 1)
    best[0] = []
    for i in range(m):
        if best[i] is None:
            continue
        for j in range(i + 1, m + 1):
            piece = "-".join(toks[i:j])
            if piece in keys and (best[j] is None or len(best[i]) + 1 < len(best[j])):
                best[j] = best[i] + [piece]
    return best[m]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_lists_match_plain_segmentation(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    keys = set(pq.read_table(os.path.join(base, "job.parquet")).column("job").to_pylist())
    ledger = pq.read_table(os.path.join(base, "time_ledger.parquet"), columns=["record_id", "job"]).to_pylist()
    want = {}
    for r in ledger:
        job = r["job"]
        if job is None or job in keys:
            want[r["record_id"]] = [job]
        else:
            split = shortest_split(job, keys)
            want[r["record_id"]] = split if split and len(split) >= 2 else [job]
    got = {r["record_id"]: list(r["jobs"]) for r in queries.conform_ledger(spark, base).collect()}
    assert got == want
