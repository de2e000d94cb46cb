-- Open operations (Not_Started or In_Progress) of open jobs (Open or In_Progress).
SELECT o.job_operation, o.job, o.op_group, o.work_center, o.description, o.est_run_hrs,
       o.operation_status, j.job_status, j.order_quantity, j.part_number
FROM job_operation o JOIN job j ON o.job = j.job
WHERE j.job_status IN ('Open', 'In_Progress')
  AND o.operation_status IN ('Not_Started', 'In_Progress')
