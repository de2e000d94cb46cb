-- Open operations, open tasks and estimated hours per work center.
WITH ops AS (
    SELECT o.*, CASE WHEN g.op_group IS NOT NULL THEN g.op_group ELSE o.job_operation END AS task_id,
           CASE WHEN g.op_group IS NOT NULL THEN g.name ELSE o.description END AS name,
           CASE WHEN g.op_group IS NOT NULL THEN 1 ELSE 0 END AS es_grupo
    FROM job_operation o JOIN job j ON o.job = j.job LEFT JOIN op_group g ON o.op_group = g.op_group
    WHERE j.job_status IN ('Open', 'In_Progress') AND o.operation_status IN ('Not_Started', 'In_Progress')
), a AS (
    SELECT work_center, count(*) AS open_operations, sum(est_run_hrs) AS backlog_hours,
           count(*) FILTER (WHERE est_run_hrs IS NULL) AS unestimated
    FROM ops GROUP BY ALL
), t AS (
    SELECT work_center, count(*) AS open_tasks FROM (SELECT DISTINCT work_center, task_id, name, es_grupo FROM ops) GROUP BY ALL
)
SELECT w.work_center, coalesce(a.open_operations, 0) AS open_operations, coalesce(t.open_tasks, 0) AS open_tasks,
       coalesce(a.backlog_hours, 0)::DECIMAL(20,2) AS backlog_hours, coalesce(a.unestimated, 0) AS unestimated
FROM work_center w LEFT JOIN a ON w.work_center = a.work_center LEFT JOIN t ON w.work_center = t.work_center
