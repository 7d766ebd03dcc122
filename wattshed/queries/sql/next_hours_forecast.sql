-- uses: system_direction_splice
WITH series AS (
    SELECT area_id, ts, system_direction AS y, max(ts) OVER (PARTITION BY area_id) AS origin
    FROM system_direction_splice
    WHERE system_direction IS NOT NULL
), steps AS (
    SELECT s.area_id, s.origin, unnest([1, 2, 3, 4, 5]) AS horizon,
        quantile_cont(s.y - d.y, [0.05, 0.15, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75, 0.85, 0.95]) AS offsets
    FROM series s LEFT JOIN series d ON d.area_id = s.area_id AND d.ts = s.ts - INTERVAL 24 HOUR
    WHERE s.ts > s.origin - INTERVAL 168 HOUR
    GROUP BY s.area_id, s.origin
)
SELECT s.area_id, horizon, CAST(unnest(range(5, 100, 10)) AS INTEGER) AS quantile_pct, s.origin,
    s.origin + to_hours(horizon) AS ts, y AS prediction, y + unnest(offsets) AS forecast
FROM steps s LEFT JOIN series d ON d.area_id = s.area_id AND d.ts = s.origin + to_hours(horizon - 24)
