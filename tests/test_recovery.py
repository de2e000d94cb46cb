"""Bookings survive a run that stops between its writes; tables are found behind any kind of path."""

from __future__ import annotations

import pytest
from shopfloor.sources import sinks
from shopfloor.sources.tables import Erp


def test_published_version_stays_whole_until_replaced(spark, tmp_path):
    root = str(tmp_path)
    sinks.publish(spark.range(3), root, "a")
    before = sinks.published(spark, root, spark.range(1).schema)
    sinks.publish(spark.range(5), root, "a")
    assert before.count() == 3 and sinks.published(spark, root, spark.range(1).schema).count() == 5


@pytest.mark.parametrize("layout", ["work_shift.parquet", "work_shift"])
def test_tables_in_folders_behind_a_uri(spark, small, tmp_path, layout):
    shifts = Erp(spark, small).work_shift
    shifts.write.parquet(str(tmp_path / layout))
    assert Erp(spark, f"file://{tmp_path}").work_shift.exceptAll(shifts).count() == 0
