-- Pieces booked against each open task's target quantity.
WITH t AS (
    SELECT o.job_operation, o.work_center, j.order_quantity,
           CASE WHEN g.op_group IS NOT NULL THEN g.op_group ELSE o.job_operation END AS task_id,
           CASE WHEN g.op_group IS NOT NULL THEN g.name ELSE o.description END AS name,
           CASE WHEN g.op_group IS NOT NULL THEN 1 ELSE 0 END AS es_grupo
    FROM job_operation o JOIN job j ON o.job = j.job LEFT JOIN op_group g ON o.op_group = g.op_group
    WHERE j.job_status IN ('Open', 'In_Progress') AND o.operation_status IN ('Not_Started', 'In_Progress')
), b AS (
    SELECT job_operation, sum(completed_quantity) AS pieces FROM time_ledger GROUP BY ALL
), a AS (
    SELECT t.work_center, t.task_id, t.name, t.es_grupo, sum(t.order_quantity)::BIGINT AS target,
           coalesce(sum(b.pieces), 0)::BIGINT AS pieces_booked
    FROM t LEFT JOIN b ON t.job_operation = b.job_operation GROUP BY ALL
)
SELECT *, CASE WHEN target <> 0 THEN pieces_booked::DOUBLE / target END AS progress FROM a
