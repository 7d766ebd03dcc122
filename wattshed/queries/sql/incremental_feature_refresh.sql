-- uses: price_spread, stored_actuals_upsert
SELECT area_id, ts, lag(amount, 24) OVER area AS smf_lag24, lag(amount, 168) OVER area AS smf_lag168,
    lag(amount - ptf, 24) OVER area AS smf_ptf_diff_lag24
FROM price_spread LEFT JOIN (FROM stored_actuals_upsert WHERE feed = 'smf') USING (area_id, ts)
WINDOW area AS (PARTITION BY area_id ORDER BY ts)
QUALIFY smf_lag24 IS DISTINCT FROM lag(smf, 24) OVER area OR smf_lag168 IS DISTINCT FROM lag(smf, 168) OVER area
