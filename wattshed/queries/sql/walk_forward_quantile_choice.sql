-- uses: baseline_from_every_hour
WITH errors AS (
    SELECT area_id, CAST(ts AS DATE) AS day, horizon, quantile_pct, count(DISTINCT ts) AS n_hours,
        sqrt(avg((actual - forecast) ** 2)) AS rmse
    FROM baseline_from_every_hour
    GROUP BY ALL
), tied AS (
    FROM errors QUALIFY rmse <= (1 + 1e-9) * min(rmse) OVER (PARTITION BY area_id, day, horizon)
), best AS (
    FROM tied QUALIFY quantile_pct = min(quantile_pct) OVER (PARTITION BY area_id, day, horizon)
), carried AS (
    SELECT area_id, day, horizon, quantile_pct AS carried_quantile_pct, rmse AS carried_rmse
    FROM errors
    SEMI JOIN (SELECT * REPLACE (day + 1 AS day) FROM best) USING (area_id, day, horizon, quantile_pct)
)
SELECT area_id, day, horizon, n_hours, quantile_pct AS best_quantile_pct, rmse AS best_rmse,
    carried_quantile_pct, carried_rmse
FROM best LEFT JOIN carried USING (area_id, day, horizon)
