-- Assigned or In_Progress assignments of active employees with their details.
SELECT a.assignment_id, a.employee, e.first_name, e.last_name, e.shift AS employee_shift_code,
       s.shift_name AS employee_shift_name, a.op_group, a.job_operation, a.work_center, a.status, a.last_updated,
       CASE WHEN a.job_operation IS NULL THEN NULL ELSE o.est_run_hrs END AS est_run_hrs,
       CASE WHEN a.job_operation IS NULL THEN NULL ELSE o.job END AS job,
       CASE WHEN a.job_operation IS NULL THEN g.name ELSE o.description END AS description,
       g.name AS op_group_name, j.order_quantity, j.part_number, j.due_date,
       CASE WHEN a.op_group IS NOT NULL AND a.job_operation IS NULL THEN 1 ELSE 0 END AS es_grupo
FROM emp_assignment a JOIN employee e ON a.employee = e.employee
     LEFT JOIN work_shift s ON e.shift = s.shift
     LEFT JOIN job_operation o ON a.job_operation = o.job_operation
     LEFT JOIN op_group g ON a.op_group = g.op_group
     LEFT JOIN job j ON o.job = j.job
WHERE a.status IN ('Assigned', 'In_Progress') AND e.active
