"""The nightly close: what it books, and that stopped and repeated runs neither lose nor repeat anything."""

from __future__ import annotations

import pytest

from shopfloor import queries
from shopfloor.sources import sinks


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


@pytest.fixture(scope="module")
def sessions(spark, small):
    return queries._sessions(spark, small)


def test_two_closes_cannot_take_the_same_place(spark, tmp_path):
    sinks.add_marker(spark, f"{tmp_path}/published/000001", "one")
    with pytest.raises(FileExistsError):
        sinks.add_marker(spark, f"{tmp_path}/published/000001", "two")
    assert sinks.marked_versions(spark, f"{tmp_path}/published") == ["one"]
