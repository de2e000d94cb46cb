-- Tasks per work center over open operations of open jobs: a matched group or
-- a standalone operation, with sorted lists, quantities, mean estimate, position.
WITH ops AS (
    SELECT o.job_operation, o.job, o.op_group, o.work_center, o.description, o.est_run_hrs,
           j.order_quantity
    FROM job_operation o JOIN job j ON o.job = j.job
    WHERE j.job_status IN ('Open', 'In_Progress')
      AND o.operation_status IN ('Not_Started', 'In_Progress')
), t AS (
    SELECT ops.*, g.op_group AS g_id,
           CASE WHEN g.op_group IS NOT NULL THEN g.op_group ELSE ops.job_operation END AS task_id,
           CASE WHEN g.op_group IS NOT NULL THEN g.name ELSE ops.description END AS name,
           CASE WHEN g.op_group IS NOT NULL THEN 1 ELSE 0 END AS es_grupo
    FROM ops LEFT JOIN op_group g ON ops.op_group = g.op_group
), dq AS (
    SELECT work_center, task_id, name, es_grupo, sum(order_quantity)::BIGINT AS distinct_job_quantity
    FROM (SELECT DISTINCT work_center, task_id, name, es_grupo, job, order_quantity FROM t)
    GROUP BY ALL
), a AS (
    SELECT work_center, task_id, name, es_grupo,
           coalesce(max(g_id), '') AS op_group_id,
           list_sort(list(job)) AS jobs,
           list_sort(list(job_operation)) AS job_operations,
           sum(order_quantity)::BIGINT AS total_quantity,
           sum(est_run_hrs)::DOUBLE / count(est_run_hrs) AS est_hours
    FROM t GROUP BY ALL
)
SELECT a.work_center, a.task_id, a.op_group_id, a.name, a.es_grupo, a.jobs, a.job_operations,
       a.total_quantity, dq.distinct_job_quantity, a.est_hours,
       row_number() OVER (PARTITION BY a.work_center
                          ORDER BY a.name ASC NULLS FIRST, a.task_id, a.es_grupo)::INTEGER AS position
FROM a JOIN dq
  ON a.work_center = dq.work_center AND a.task_id = dq.task_id
 AND a.name IS NOT DISTINCT FROM dq.name AND a.es_grupo = dq.es_grupo
