-- Report bodies decoded: object flag, fields as text, lenient hours, integer uptime.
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
