WITH stored AS (
    SELECT 'market_hours' AS table_name, * FROM market_hours
    UNION ALL
    SELECT 'forecast_hours', * FROM forecast_hours
)
SELECT table_name, area_id, feed, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
    count(*) - count(DISTINCT ts) AS n_repeated,
    date_diff('hour', min(ts), max(ts)) + 1 - count(DISTINCT ts) AS n_missing,
    count(DISTINCT ts) FILTER (amount IS NULL) AS n_null, n_repeated = 0 AND n_missing = 0 AS is_regular
FROM stored
GROUP BY table_name, area_id, feed
