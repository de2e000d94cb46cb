-- Ledger rows booked on UTC day 2026-02-16, newest first.
SELECT record_id, employee, job, job_operation, actual_run_hrs, record_date,
       DATE '2026-02-16' AS record_day,
       row_number() OVER (ORDER BY record_date DESC, record_id DESC)::INTEGER AS position
FROM time_ledger
WHERE record_date >= TIMESTAMPTZ '2026-02-16 00:00:00+00' AND record_date < TIMESTAMPTZ '2026-02-17 00:00:00+00'
