-- uses: weather_hours
WITH of_run AS (
    FROM weather_hours WHERE site_no BETWEEN 1 AND 7
    QUALIFY run_id = first(run_id) OVER (PARTITION BY area_id, ts_utc ORDER BY fetched_at DESC, block_id DESC)
), of_site AS (
    FROM of_run
    QUALIFY row_number() OVER (PARTITION BY area_id, ts_utc, site_no ORDER BY fetched_at DESC, block_id DESC) = 1
)
SELECT table_name, area_id, ts_utc, site_no, CAST(printf('%.1f', reading) AS DOUBLE) AS reading
FROM of_site UNPIVOT INCLUDE NULLS (
    reading FOR table_name IN (temperature, humidity, precipitation, code, cloud_cover, wind_speed)
)
