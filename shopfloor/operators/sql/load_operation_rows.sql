-- Every operation row checked as an incoming load, with the first failing rule.
WITH d AS (SELECT job_operation FROM job_operation GROUP BY ALL HAVING count(*) > 1),
x AS (
    SELECT o.*,
      CASE
        WHEN o.job_operation IS NULL OR o.job_operation = '' OR o.job IS NULL OR o.job = ''
             OR o.work_center IS NULL OR o.work_center = '' THEN 'missing_required'
        WHEN length(o.job_operation) > 100 OR length(o.work_center) > 100 OR length(o.job) > 50
             OR coalesce(length(o.op_group), 0) > 50 OR coalesce(length(o.description), 0) > 500 THEN 'too_long'
        WHEN o.job_operation IN (SELECT job_operation FROM d) THEN 'duplicate_key'
        WHEN o.job NOT IN (SELECT job FROM job) THEN 'job_not_found'
        WHEN o.op_group IS NOT NULL AND o.op_group NOT IN (SELECT op_group FROM op_group) THEN 'group_not_found'
        WHEN o.work_center NOT IN (SELECT work_center FROM work_center) THEN 'work_center_not_found'
      END AS reject_reason
    FROM job_operation o
)
SELECT job_operation, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN coalesce(created_date, TIMESTAMPTZ '2026-03-05 00:00:00+00') ELSE created_date END AS created_date
FROM x
