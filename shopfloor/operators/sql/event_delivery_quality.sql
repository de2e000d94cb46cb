-- Per terminal and UTC event day: rows, distinct events, copies, late arrivals, largest delay.
WITH t AS (
    SELECT device_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows FROM terminal_event GROUP BY ALL
), d AS (
    SELECT device_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS distinct_events,
           count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_events,
           max((epoch_us(received_at) - epoch_us(ts))::DOUBLE / 1e6) AS max_delay_seconds
    FROM (SELECT DISTINCT ON (device_id, seq) * FROM terminal_event) GROUP BY ALL
)
SELECT t.device_id, t.day, t.rows, d.distinct_events, t.rows - d.distinct_events AS copies, d.late_events,
       d.max_delay_seconds
FROM t JOIN d ON t.device_id = d.device_id AND t.day = d.day
