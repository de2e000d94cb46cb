-- Assignment snapshot after API bookings: Completed reports complete every matching assignment.
WITH parsed AS (
WITH p AS (
    SELECT ingest_id, received_at, j AS body,
           coalesce(json_type(j) = 'OBJECT' AND json_array_length(json_keys(j)) > 0, false) AS is_object
    FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS j FROM raw_report)
), f AS (
    SELECT ingest_id, received_at, is_object,
           CASE WHEN is_object THEN json_extract_string(body, '$.Employee') END AS employee,
           CASE WHEN is_object THEN json_extract_string(body, '$.Job') END AS job,
           CASE WHEN is_object THEN json_extract_string(body, '$.Job_Operation') END AS job_operation,
           CASE WHEN is_object THEN json_extract_string(body, '$.Op_Group') END AS op_group,
           CASE WHEN is_object THEN json_extract_string(body, '$.Work_Center') END AS work_center,
           CASE WHEN is_object THEN json_extract_string(body, '$.Part_Number') END AS part_number,
           CASE WHEN is_object THEN json_extract_string(body, '$.Actual_Run_Hrs') END AS hours_text,
           CASE WHEN is_object THEN json_type(body, '$.Actual_Run_Hrs') END AS htype,
           CASE WHEN is_object THEN json_extract_string(body, '$.Status') END AS status,
           CASE WHEN is_object THEN json_type(body, '$.Timestamp') END AS ttype,
           CASE WHEN is_object THEN json_extract_string(body, '$.Timestamp') END AS ttext
    FROM p
)
SELECT ingest_id, received_at, is_object, employee, job, job_operation, op_group, work_center, part_number,
       hours_text,
       CASE WHEN htype IS NULL OR htype = 'NULL' THEN NULL
            WHEN htype IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN hours_text::DOUBLE
            WHEN htype = 'VARCHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract(hours_text,
                 '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE), 0)
            ELSE 0 END AS hours,
       status,
       CASE WHEN ttype IN ('BIGINT', 'UBIGINT') THEN ttext::BIGINT END AS device_uptime
FROM f
), r AS (
    SELECT parsed.*,
      CASE
        WHEN NOT is_object THEN 'invalid_json'
        WHEN employee IS NULL OR employee = '' THEN 'missing_Employee'
        WHEN job IS NULL OR job = '' THEN 'missing_Job'
        WHEN job_operation IS NULL OR job_operation = '' THEN 'missing_Job_Operation'
        WHEN work_center IS NULL OR work_center = '' THEN 'missing_Work_Center'
        WHEN part_number IS NULL OR part_number = '' THEN 'missing_Part_Number'
        WHEN hours_text IS NULL OR hours_text = '' THEN 'missing_Actual_Run_Hrs'
        WHEN status IS NULL OR status = '' THEN 'missing_Status'
        WHEN hours < 0 THEN 'negative_hours'
        WHEN hours > 24 THEN 'hours_over_24'
      END AS content_reason
    FROM parsed
), d AS (
    SELECT r.*, coalesce(content_reason,
      CASE
        WHEN employee NOT IN (SELECT employee FROM employee) THEN 'employee_not_found'
        WHEN job_operation NOT IN (SELECT job_operation FROM job_operation) THEN 'operation_not_found'
        WHEN job NOT IN (SELECT job FROM job) THEN 'job_not_found'
        WHEN work_center NOT IN (SELECT work_center FROM work_center) THEN 'work_center_not_found'
      END) AS reject_reason
    FROM r
)
, dec AS (
    SELECT d.*, reject_reason IS NULL AS accepted,
           CASE WHEN reject_reason IS NULL THEN coalesce(received_at, TIMESTAMPTZ '2026-03-05 00:00:00+00') END AS record_date,
           CASE WHEN reject_reason IS NULL THEN round(hours::DECIMAL(38,18), 4)::DECIMAL(10,4) END AS actual_run_hrs
    FROM d
), comp AS (
    SELECT employee, job_operation, max(record_date) AS done_at FROM dec
    WHERE accepted AND status = 'Completed' GROUP BY ALL
)
SELECT a.assignment_id, a.employee, a.job_operation,
       CASE WHEN c.done_at IS NOT NULL THEN 'Completed' ELSE a.status END AS status,
       CASE WHEN c.done_at IS NOT NULL THEN c.done_at ELSE a.last_updated END AS last_updated,
       a.completed_date, c.done_at IS NOT NULL AS changed
FROM emp_assignment a LEFT JOIN comp c ON a.employee = c.employee AND a.job_operation = c.job_operation
