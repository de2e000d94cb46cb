-- Task list with distinct sorted lists; a standalone task's id is its operation id.
WITH t AS (
    SELECT o.*, j.order_quantity,
           CASE WHEN g.op_group IS NOT NULL THEN g.op_group ELSE o.job_operation END AS task_id,
           CASE WHEN g.op_group IS NOT NULL THEN g.name ELSE o.description END AS name,
           CASE WHEN g.op_group IS NOT NULL THEN 1 ELSE 0 END AS es_grupo
    FROM job_operation o JOIN job j ON o.job = j.job LEFT JOIN op_group g ON o.op_group = g.op_group
    WHERE j.job_status IN ('Open', 'In_Progress') AND o.operation_status IN ('Not_Started', 'In_Progress')
)
SELECT work_center, task_id, task_id AS op_group_id, name, es_grupo, list_sort(list_distinct(list(job))) AS jobs,
       list_sort(list_distinct(list(job_operation))) AS job_operations, sum(order_quantity)::BIGINT AS total_quantity,
       sum(est_run_hrs)::DOUBLE / count(est_run_hrs) AS est_hours
FROM t GROUP BY ALL
