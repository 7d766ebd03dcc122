WITH sound AS (
    SELECT area_id, run_id, site_no, block_id
    FROM weather_blocks
    WHERE len(COLUMNS('_2m$|_10m$|precipitation|weather_code|cloud_cover'))
        = CASE WHEN step_seconds > 0 THEN len(range(start_epoch, end_epoch, step_seconds)) END
    QUALIFY row_number() OVER (PARTITION BY area_id, run_id, site_no ORDER BY fetched_at DESC, block_id DESC) = 1
)
SELECT run_id, site_no, area_id, site_name, latitude, longitude,
    'temperature_2m,relative_humidity_2m,precipitation,weather_code,cloud_cover,wind_speed_10m' AS variables,
    16 AS forecast_days, CAST(started_utc AS DATE) AS first_day_utc, first_day_utc + 15 AS last_day_utc, block_id,
    CASE WHEN block_id IS NOT NULL THEN 'answered' WHEN latitude + longitude IS NULL THEN 'no_position' ELSE 'due' END
        AS status
FROM load_runs
JOIN (SELECT DISTINCT * FROM weather_sites) USING (area_id)
LEFT JOIN sound USING (area_id, run_id, site_no)
WHERE job = 'weather'
