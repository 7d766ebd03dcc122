-- uses: imbalance_features
WITH long AS (
    SELECT area_id, feature, x + 0 * system_direction AS x, system_direction + 0 * x AS y
    FROM imbalance_features UNPIVOT INCLUDE NULLS (
        x FOR feature IN (
            demand, wind, hydro, solar, ptf, failure_mw, demand_renewable_diff, demand_diff24,
            system_direction_lag1, smf_lag168, smf_lag24, smf_ptf_diff_lag24,
            system_direction_ma3, system_direction_ma6, system_direction_ma12
        )
    )
)
SELECT area_id, feature, count(x) AS n_pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM long
GROUP BY ALL
