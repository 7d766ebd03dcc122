SELECT area_id, run_id, CAST(started_utc + INTERVAL 3 HOUR AS DATE) - 14 AS expired_day,
    row_number() OVER (PARTITION BY area_id ORDER BY started_utc, run_id) AS turn
FROM load_runs
WHERE job = 'curves'
