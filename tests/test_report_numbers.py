"""Numbers in report bodies: literals, repeated fields, and values beyond any decimal. Bodies are made up."""

from __future__ import annotations

from shopfloor.operators import ingest


def _parsed(spark, hours: str, extra: str = ""):
    body = ('{"Employee": 1.50, "Job": 1e3, "Job_Operation": "O", "Work_Center": "C", "Part_Number": "P", '
            f'"Status": "Completed", "Actual_Run_Hrs": {hours}{extra}}}')
    raw = spark.createDataFrame([(1, None, body)], "ingest_id long, received_at timestamp, body string")
    return ingest.validate_time_reports(ingest.parse_time_reports(raw)).first()


def test_numbers_keep_their_literal(spark):
    r = _parsed(spark, "1.5E1")
    assert (r.employee, r.job, r.hours_text, r.hours, r.valid) == ("1.50", "1e3", "1.5E1", 15.0, True)


def test_huge_hours_are_rejected(spark):
    for hours in ("1e25", '"1e25"', "123456789012345678901234567890"):
        r = _parsed(spark, hours)
        assert r.reject_reason == "hours_over_24" and r.hours > 1e24
    assert _parsed(spark, '"-1e25"').reject_reason == "negative_hours"
    assert _parsed(spark, '"abc"').hours == 0


def test_last_of_repeated_fields_counts(spark):
    r = _parsed(spark, "3", ', "Actual_Run_Hrs": 4.0')
    assert (r.is_object, r.hours_text, r.hours) == (True, "4.0", 4.0)
