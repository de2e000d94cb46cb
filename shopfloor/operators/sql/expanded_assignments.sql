-- Open assignments with each assigned group expanded to its member operations,
-- listed under every distinct center of the own operation and the member.
WITH a AS (
    SELECT a.* FROM emp_assignment a
    WHERE a.status <> 'Closed' AND a.employee IN (SELECT employee FROM employee)
), pairs AS (
    SELECT a.*, m.job_operation AS member_operation
    FROM a LEFT JOIN job_operation m ON a.op_group = m.op_group
), x AS (
    SELECT p.*, o.job AS own_job, o.description AS own_desc, o.est_run_hrs AS own_est, o.work_center AS own_wc,
           m.job AS mem_job, m.description AS mem_desc, m.est_run_hrs AS mem_est, m.work_center AS mem_wc
    FROM pairs p LEFT JOIN job_operation o ON p.job_operation = o.job_operation
                 LEFT JOIN job_operation m ON p.member_operation = m.job_operation
), c AS (
    SELECT x.*, own_wc AS requested_center FROM x WHERE own_wc IS NOT NULL
    UNION ALL
    SELECT x.*, mem_wc AS requested_center FROM x WHERE mem_wc IS NOT NULL AND (own_wc IS NULL OR mem_wc <> own_wc)
), r AS (
    SELECT c.requested_center, c.assignment_id, c.member_operation, c.employee, e.first_name, e.last_name,
           e.shift AS employee_shift_code, s.shift_name AS employee_shift_name, c.op_group, c.job_operation,
           c.last_updated, c.status,
           CASE WHEN c.job_operation IS NOT NULL THEN c.own_est ELSE c.mem_est END AS est_run_hrs,
           CASE WHEN c.job_operation IS NOT NULL THEN c.own_job ELSE c.mem_job END AS job,
           CASE WHEN c.job_operation IS NOT NULL THEN c.own_desc ELSE c.mem_desc END AS description,
           g.name AS op_group_name,
           CASE WHEN c.job_operation IS NOT NULL THEN c.own_wc ELSE c.mem_wc END AS work_center,
           CASE WHEN c.op_group IS NOT NULL AND c.job_operation IS NULL THEN 1 ELSE 0 END AS es_grupo
    FROM c JOIN employee e ON c.employee = e.employee
           LEFT JOIN work_shift s ON e.shift = s.shift
           LEFT JOIN op_group g ON c.op_group = g.op_group
)
SELECT r.requested_center, r.assignment_id, r.member_operation, r.employee, r.first_name, r.last_name,
       r.employee_shift_code, r.employee_shift_name, r.op_group, r.job_operation, r.last_updated, r.status,
       r.est_run_hrs, r.job, r.description, r.op_group_name, r.work_center, j.order_quantity, j.part_number,
       r.es_grupo,
       row_number() OVER (PARTITION BY r.requested_center ORDER BY r.employee, r.last_updated DESC NULLS LAST,
                          r.assignment_id, r.member_operation NULLS FIRST)::INTEGER AS position,
       (count(*) OVER (PARTITION BY r.requested_center))::INTEGER AS list_size
FROM r LEFT JOIN job j ON r.job = j.job
