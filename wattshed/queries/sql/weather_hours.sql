-- One row per sound block and grid time, with NaN read as null.
WITH gridded AS (
    SELECT *, CASE WHEN step_seconds > 0 THEN range(start_epoch, end_epoch, step_seconds) END AS grid
    FROM weather_blocks
), unpacked AS (
    SELECT block_id, run_id, area_id, site_no, fetched_at, make_timestamp(unnest(grid) * 1000000) AS ts_utc,
        unnest(temperature_2m) AS temperature, unnest(relative_humidity_2m) AS humidity,
        unnest(precipitation) AS precipitation, unnest(weather_code) AS code,
        unnest(cloud_cover) AS cloud_cover, unnest(wind_speed_10m) AS wind_speed
    FROM gridded
    WHERE len(COLUMNS('_2m$|_10m$|precipitation|weather_code|cloud_cover')) = len(grid)
)
SELECT DISTINCT block_id, run_id, area_id, site_no, fetched_at, ts_utc,
    nullif(CAST(COLUMNS('temperature|humidity|precipitation|code|cloud_cover|wind_speed') AS DOUBLE), 'NaN'::DOUBLE)
        AS '\0'
FROM unpacked
