-- Terminal events once per (device_id, seq); copies share every value.
SELECT DISTINCT device_id, seq, ts, kind, level, received_at FROM terminal_event
