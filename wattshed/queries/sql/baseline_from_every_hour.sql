-- uses: known_net
WITH hours AS (
    SELECT y.area_id, y.ts, y.net AS actual, d.net AS prediction,
        y.ts > max(y.ts) OVER (PARTITION BY y.area_id) - INTERVAL 72 HOUR AS is_validation
    FROM known_net y LEFT JOIN known_net d ON d.area_id = y.area_id AND d.ts = y.ts - INTERVAL 24 HOUR
), origins AS (
    SELECT area_id, o.ts - INTERVAL 1 HOUR AS origin, o.is_validation,
        quantile_cont(r.actual - r.prediction, [0.05, 0.15, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75, 0.85, 0.95])
            AS offsets
    FROM hours o JOIN hours r USING (area_id)
    WHERE r.ts < o.ts AND r.ts >= o.ts - INTERVAL 168 HOUR AND r.prediction IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM origins
)
SELECT s.area_id, origin, horizon, CAST(unnest(range(5, 100, 10)) AS INTEGER) AS quantile_pct, ts, actual,
    prediction, prediction + unnest(offsets) AS forecast, s.is_validation
FROM steps s JOIN hours t ON t.area_id = s.area_id AND t.ts = origin + to_hours(horizon)
WHERE prediction IS NOT NULL
