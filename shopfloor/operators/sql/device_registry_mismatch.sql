-- Terminals whose events disagree with the registry.
WITH ev AS (SELECT device_id, work_center, count(*) AS events FROM terminal_event GROUP BY ALL),
dev AS (SELECT device_id, sum(events) AS events FROM ev GROUP BY ALL),
reg AS (SELECT device_id, max(CASE WHEN active THEN 1 ELSE 0 END) AS any_active FROM center_device GROUP BY ALL)
SELECT dev.device_id, 'unregistered' AS issue, NULL::VARCHAR AS work_center, dev.events
FROM dev WHERE dev.device_id NOT IN (SELECT device_id FROM reg)
UNION ALL
SELECT dev.device_id, 'inactive', NULL, dev.events FROM dev JOIN reg USING (device_id) WHERE reg.any_active = 0
UNION ALL
SELECT ev.device_id, 'center_mismatch', ev.work_center, ev.events FROM ev
WHERE ev.device_id IN (SELECT device_id FROM reg)
  AND NOT EXISTS (SELECT 1 FROM center_device c WHERE c.device_id = ev.device_id AND c.work_center = ev.work_center)
