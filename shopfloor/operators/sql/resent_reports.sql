-- Report bodies received more than once, byte for byte.
SELECT min(ingest_id) AS first_ingest_id, max(ingest_id) AS last_ingest_id, count(*) AS copies
FROM raw_report WHERE body IS NOT NULL GROUP BY body HAVING count(*) >= 2
