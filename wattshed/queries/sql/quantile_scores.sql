-- uses: baseline_quantile_forecasts
SELECT area_id, horizon, quantile_pct, count(*) AS n_pairs, sqrt(avg((actual - forecast) ** 2)) AS rmse,
    CASE
        WHEN n_pairs < 2 THEN NULL
        WHEN count(DISTINCT actual) = 1 THEN CAST(rmse < 1e-9 AS DOUBLE)
        ELSE 1 - sum((actual - forecast) ** 2) / (n_pairs * var_pop(actual))
    END AS r2
FROM baseline_quantile_forecasts
GROUP BY area_id, horizon, quantile_pct
