-- Tasks over all operations of open jobs, finished ones included.
WITH t AS (
    SELECT o.*, j.order_quantity, g.op_group AS g_id,
           CASE WHEN g.op_group IS NOT NULL THEN g.op_group ELSE o.job_operation END AS task_id,
           CASE WHEN g.op_group IS NOT NULL THEN g.name ELSE o.description END AS name
    FROM job_operation o JOIN job j ON o.job = j.job LEFT JOIN op_group g ON o.op_group = g.op_group
    WHERE j.job_status IN ('Open', 'In_Progress')
)
SELECT work_center, task_id, coalesce(max(g_id), '') AS op_group_id, name, list_sort(list(job)) AS jobs,
       sum(order_quantity)::BIGINT AS total_quantity
FROM t GROUP BY work_center, task_id, name
