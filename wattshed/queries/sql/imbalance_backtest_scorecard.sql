-- uses: imbalance_features, live_cutoffs
WITH series AS (
    SELECT area_id, ts, system_direction AS actual FROM imbalance_features WHERE system_direction IS NOT NULL
), hours AS (
    SELECT y.*, d.actual AS prediction,
        quantile_cont(y.actual - d.actual, [0.05, 0.15, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75, 0.85, 0.95]) OVER (
            PARTITION BY y.area_id ORDER BY y.ts
            RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
        ) AS offsets
    FROM series y LEFT JOIN series d ON d.area_id = y.area_id AND d.ts = y.ts - INTERVAL 24 HOUR
    QUALIFY y.ts > max(y.ts) OVER (PARTITION BY y.area_id) - INTERVAL 72 HOUR
), forecasts AS (
    SELECT area_id, date_diff('hour', o.ts, t.ts) + 1 AS horizon, unnest(range(5, 100, 10)) / 100 AS q,
        t.actual, t.prediction + unnest(o.offsets) AS forecast
    FROM hours o JOIN hours t USING (area_id)
    WHERE t.ts BETWEEN o.ts AND o.ts + INTERVAL 4 HOUR
), scores AS (
    SELECT area_id, horizon, q, sqrt(avg((actual - forecast) ** 2)) AS rmse,
        CASE
            WHEN count(*) < 2 THEN NULL
            WHEN count(DISTINCT actual) = 1 THEN CAST(rmse < 1e-9 AS DOUBLE)
            ELSE round_even(1 - rmse * rmse / var_pop(actual), 2)
        END AS r2
    FROM forecasts
    WHERE forecast IS NOT NULL
    GROUP BY area_id, horizon, q
), best AS (
    SELECT area_id, horizon, min(q) AS q, first(r2 ORDER BY q) AS r2
    FROM (FROM scores QUALIFY rmse <= (1 + 1e-9) * min(rmse) OVER (PARTITION BY area_id, horizon))
    GROUP BY ALL
), cards AS (
    SELECT area_id, map(list(horizon), list(q)) AS q, map(list(horizon), list(r2)) AS r2 FROM best GROUP BY ALL
)
SELECT area_id, cutoff AS result_day,
    q[1] AS t1_best_q, q[2] AS t2_best_q, q[3] AS t3_best_q, q[4] AS t4_best_q, q[5] AS t5_best_q,
    r2[1] AS t1_r2, r2[2] AS t2_r2, r2[3] AS t3_r2, r2[4] AS t4_r2, r2[5] AS t5_r2
FROM cards JOIN live_cutoffs USING (area_id)
