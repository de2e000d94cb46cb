-- Per work center, not-Closed assignments of active employees, numbered by employee and newest update.
SELECT a.work_center, a.assignment_id, a.employee, e.first_name, e.last_name, a.status, a.job_operation, a.op_group,
       CASE WHEN a.job_operation IS NULL THEN NULL ELSE o.job END AS job,
       CASE WHEN a.job_operation IS NULL THEN g.name ELSE o.description END AS description,
       CASE WHEN a.op_group IS NOT NULL AND a.job_operation IS NULL THEN 1 ELSE 0 END AS es_grupo,
       a.last_updated,
       row_number() OVER (PARTITION BY a.work_center ORDER BY a.employee, a.last_updated DESC NULLS LAST,
                          a.assignment_id)::INTEGER AS position
FROM emp_assignment a JOIN employee e ON a.employee = e.employee
     LEFT JOIN job_operation o ON a.job_operation = o.job_operation
     LEFT JOIN op_group g ON a.op_group = g.op_group
WHERE a.status <> 'Closed' AND e.active
