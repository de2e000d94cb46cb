-- Every assignment row checked as an incoming load, with the first failing rule.
WITH d AS (SELECT assignment_id FROM emp_assignment GROUP BY ALL HAVING count(*) > 1),
x AS (
    SELECT a.*,
      CASE
        WHEN a.employee IS NULL OR a.employee = '' OR a.work_center IS NULL OR a.work_center = '' THEN 'missing_required'
        WHEN a.assignment_id IN (SELECT assignment_id FROM d) THEN 'duplicate_key'
        WHEN a.employee NOT IN (SELECT employee FROM employee) THEN 'employee_not_found'
        WHEN a.job_operation IS NOT NULL AND a.job_operation NOT IN (SELECT job_operation FROM job_operation) THEN 'operation_not_found'
        WHEN a.op_group IS NOT NULL AND a.op_group NOT IN (SELECT op_group FROM op_group) THEN 'group_not_found'
        WHEN a.work_center NOT IN (SELECT work_center FROM work_center) THEN 'work_center_not_found'
      END AS reject_reason
    FROM emp_assignment a
)
SELECT assignment_id, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN coalesce(last_updated, TIMESTAMPTZ '2026-03-05 00:00:00+00') ELSE last_updated END AS last_updated,
       CASE WHEN reject_reason IS NULL THEN coalesce(assigned_date, TIMESTAMPTZ '2026-03-05 00:00:00+00') ELSE assigned_date END AS assigned_date
FROM x
