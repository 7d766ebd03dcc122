-- uses: baseline_quantile_forecasts
SELECT horizon, quantile_pct, count(*) AS n_pairs, count(DISTINCT area_id) AS n_areas,
    count(*) FILTER (actual <= forecast + 0.000001) / count(*) AS coverage,
    avg(abs(actual - forecast) * if(actual > forecast, quantile_pct, 100 - quantile_pct) / 100) AS pinball_loss
FROM baseline_quantile_forecasts
GROUP BY ALL
