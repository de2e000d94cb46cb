-- Ledger rows repeating the previous booking of the same work within 60 seconds.
WITH x AS (
    SELECT record_id, record_date,
           lag(record_id) OVER w AS earlier_record_id, lag(record_date) OVER w AS earlier_date
    FROM time_ledger
    WINDOW w AS (PARTITION BY employee, job, job_operation, work_center, actual_run_hrs, status
                 ORDER BY record_date ASC NULLS FIRST, record_id)
)
SELECT record_id, earlier_record_id, (epoch_us(record_date) - epoch_us(earlier_date))::DOUBLE / 1e6 AS gap_seconds
FROM x
WHERE earlier_record_id IS NOT NULL AND epoch_us(record_date) - epoch_us(earlier_date) <= 60000000
