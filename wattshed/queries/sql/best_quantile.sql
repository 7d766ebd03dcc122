-- uses: quantile_scores
SELECT area_id, horizon, n_pairs, quantile_pct AS best_quantile_pct, rmse AS best_rmse, r2 AS best_r2
FROM (FROM quantile_scores QUALIFY rmse <= (1 + 1e-9) * min(rmse) OVER (PARTITION BY area_id, horizon))
QUALIFY quantile_pct = min(quantile_pct) OVER (PARTITION BY area_id, horizon)
