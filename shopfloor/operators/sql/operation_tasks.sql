-- One task row per operation whose job exists, any status.
SELECT o.work_center, o.job_operation,
       CASE WHEN g.op_group IS NOT NULL THEN g.op_group ELSE o.job_operation END AS task_id,
       coalesce(g.op_group, '') AS op_group_id,
       CASE WHEN g.op_group IS NOT NULL THEN g.name ELSE o.description END AS name,
       CASE WHEN g.op_group IS NOT NULL THEN 1 ELSE 0 END AS es_grupo,
       [o.job] AS jobs, j.order_quantity::BIGINT AS total_quantity, o.est_run_hrs::DOUBLE AS est_hours
FROM job_operation o JOIN job j ON o.job = j.job LEFT JOIN op_group g ON o.op_group = g.op_group
