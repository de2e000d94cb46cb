-- Violations of the schema's key, not-null and reference rules, one row per (table, key, rule).
-- A ledger job that is not a key passes when it splits at '-' into two or more job keys.
WITH RECURSIVE unknown AS (
    SELECT record_id, job FROM time_ledger WHERE job IS NOT NULL AND job NOT IN (SELECT job FROM job WHERE job IS NOT NULL)
), seg(record_id, rest, n) AS (
    SELECT record_id, job, 0 FROM unknown
    UNION
    SELECT s.record_id, substr(s.rest, length(k.job) + 2), s.n + 1
    FROM seg s JOIN job k ON starts_with(s.rest, k.job || '-')
), split_ok AS (
    SELECT DISTINCT s.record_id FROM seg s JOIN job k ON s.rest = k.job WHERE s.n >= 1
)
SELECT DISTINCT * FROM (
SELECT 'employee' AS "table", employee::VARCHAR AS key, 'duplicate_key' AS rule FROM employee GROUP BY employee HAVING count(*) > 1
UNION ALL
SELECT 'job' AS "table", job::VARCHAR AS key, 'duplicate_key' AS rule FROM job GROUP BY job HAVING count(*) > 1
UNION ALL
SELECT 'op_group' AS "table", op_group::VARCHAR AS key, 'duplicate_key' AS rule FROM op_group GROUP BY op_group HAVING count(*) > 1
UNION ALL
SELECT 'work_center' AS "table", work_center::VARCHAR AS key, 'duplicate_key' AS rule FROM work_center GROUP BY work_center HAVING count(*) > 1
UNION ALL
SELECT 'job_operation' AS "table", job_operation::VARCHAR AS key, 'duplicate_key' AS rule FROM job_operation GROUP BY job_operation HAVING count(*) > 1
UNION ALL
SELECT 'emp_assignment' AS "table", assignment_id::VARCHAR AS key, 'duplicate_key' AS rule FROM emp_assignment GROUP BY assignment_id HAVING count(*) > 1
UNION ALL
SELECT 'time_ledger' AS "table", record_id::VARCHAR AS key, 'duplicate_key' AS rule FROM time_ledger GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'center_device' AS "table", device_id::VARCHAR AS key, 'duplicate_key' AS rule FROM center_device GROUP BY device_id HAVING count(*) > 1
UNION ALL
SELECT 'employee', employee::VARCHAR, 'not_null:first_name' FROM employee WHERE first_name IS NULL
UNION ALL
SELECT 'employee', employee::VARCHAR, 'not_null:last_name' FROM employee WHERE last_name IS NULL
UNION ALL
SELECT 'job', job::VARCHAR, 'not_null:part_number' FROM job WHERE part_number IS NULL
UNION ALL
SELECT 'job', job::VARCHAR, 'not_null:order_quantity' FROM job WHERE order_quantity IS NULL
UNION ALL
SELECT 'op_group', op_group::VARCHAR, 'not_null:name' FROM op_group WHERE name IS NULL
UNION ALL
SELECT 'job_operation', job_operation::VARCHAR, 'not_null:job' FROM job_operation WHERE job IS NULL
UNION ALL
SELECT 'job_operation', job_operation::VARCHAR, 'not_null:work_center' FROM job_operation WHERE work_center IS NULL
UNION ALL
SELECT 'emp_assignment', assignment_id::VARCHAR, 'not_null:employee' FROM emp_assignment WHERE employee IS NULL
UNION ALL
SELECT 'emp_assignment', assignment_id::VARCHAR, 'not_null:work_center' FROM emp_assignment WHERE work_center IS NULL
UNION ALL
SELECT 'time_ledger', record_id::VARCHAR, 'not_null:employee' FROM time_ledger WHERE employee IS NULL
UNION ALL
SELECT 'time_ledger', record_id::VARCHAR, 'not_null:job' FROM time_ledger WHERE job IS NULL
UNION ALL
SELECT 'time_ledger', record_id::VARCHAR, 'not_null:job_operation' FROM time_ledger WHERE job_operation IS NULL
UNION ALL
SELECT 'time_ledger', record_id::VARCHAR, 'not_null:work_center' FROM time_ledger WHERE work_center IS NULL
UNION ALL
SELECT 'time_ledger', record_id::VARCHAR, 'not_null:actual_run_hrs' FROM time_ledger WHERE actual_run_hrs IS NULL
UNION ALL
SELECT 'center_device', device_id::VARCHAR, 'not_null:work_center' FROM center_device WHERE work_center IS NULL
UNION ALL
SELECT 'job_operation', job_operation::VARCHAR, 'fk:job' FROM job_operation WHERE job IS NOT NULL AND job NOT IN (SELECT job FROM job WHERE job IS NOT NULL)
UNION ALL
SELECT 'job_operation', job_operation::VARCHAR, 'fk:op_group' FROM job_operation WHERE op_group IS NOT NULL AND op_group NOT IN (SELECT op_group FROM op_group WHERE op_group IS NOT NULL)
UNION ALL
SELECT 'job_operation', job_operation::VARCHAR, 'fk:work_center' FROM job_operation WHERE work_center IS NOT NULL AND work_center NOT IN (SELECT work_center FROM work_center WHERE work_center IS NOT NULL)
UNION ALL
SELECT 'emp_assignment', assignment_id::VARCHAR, 'fk:employee' FROM emp_assignment WHERE employee IS NOT NULL AND employee NOT IN (SELECT employee FROM employee WHERE employee IS NOT NULL)
UNION ALL
SELECT 'emp_assignment', assignment_id::VARCHAR, 'fk:job_operation' FROM emp_assignment WHERE job_operation IS NOT NULL AND job_operation NOT IN (SELECT job_operation FROM job_operation WHERE job_operation IS NOT NULL)
UNION ALL
SELECT 'emp_assignment', assignment_id::VARCHAR, 'fk:op_group' FROM emp_assignment WHERE op_group IS NOT NULL AND op_group NOT IN (SELECT op_group FROM op_group WHERE op_group IS NOT NULL)
UNION ALL
SELECT 'emp_assignment', assignment_id::VARCHAR, 'fk:work_center' FROM emp_assignment WHERE work_center IS NOT NULL AND work_center NOT IN (SELECT work_center FROM work_center WHERE work_center IS NOT NULL)
UNION ALL
SELECT 'time_ledger', record_id::VARCHAR, 'fk:employee' FROM time_ledger WHERE employee IS NOT NULL AND employee NOT IN (SELECT employee FROM employee WHERE employee IS NOT NULL)
UNION ALL
SELECT 'time_ledger', record_id::VARCHAR, 'fk:job_operation' FROM time_ledger WHERE job_operation IS NOT NULL AND job_operation NOT IN (SELECT job_operation FROM job_operation WHERE job_operation IS NOT NULL)
UNION ALL
SELECT 'time_ledger', record_id::VARCHAR, 'fk:work_center' FROM time_ledger WHERE work_center IS NOT NULL AND work_center NOT IN (SELECT work_center FROM work_center WHERE work_center IS NOT NULL)
UNION ALL
SELECT 'center_device', device_id::VARCHAR, 'fk:work_center' FROM center_device WHERE work_center IS NOT NULL AND work_center NOT IN (SELECT work_center FROM work_center WHERE work_center IS NOT NULL)
UNION ALL
SELECT 'time_ledger', u.record_id::VARCHAR, 'fk:job' FROM unknown u WHERE u.record_id NOT IN (SELECT record_id FROM split_ok)
)
