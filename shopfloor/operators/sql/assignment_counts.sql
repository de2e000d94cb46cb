-- Dispatch rows each work center's terminal would receive.
WITH a AS (
    SELECT a.* FROM emp_assignment a WHERE a.status <> 'Closed' AND a.employee IN (SELECT employee FROM employee)
), pairs AS (
    SELECT a.job_operation, m.job_operation AS member_operation FROM a LEFT JOIN job_operation m ON a.op_group = m.op_group
), x AS (
    SELECT o.work_center AS own_wc, m.work_center AS mem_wc
    FROM pairs p LEFT JOIN job_operation o ON p.job_operation = o.job_operation
                 LEFT JOIN job_operation m ON p.member_operation = m.job_operation
), c AS (
    SELECT own_wc AS wc FROM x WHERE own_wc IS NOT NULL
    UNION ALL
    SELECT mem_wc FROM x WHERE mem_wc IS NOT NULL AND (own_wc IS NULL OR mem_wc <> own_wc)
)
SELECT w.work_center, (SELECT count(*) FROM c WHERE c.wc = w.work_center) AS row_count FROM work_center w
