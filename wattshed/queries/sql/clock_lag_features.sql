-- uses: price_spread, stream_direction_features
WITH marginal AS (SELECT DISTINCT * FROM market_hours WHERE feed = 'smf')
SELECT p.area_id, p.ts, system_direction_lag1, d.amount AS smf_lag24, w.amount AS smf_lag168,
    s.smf_ptf_diff AS smf_ptf_diff_lag24, system_direction_ma3, system_direction_ma6, system_direction_ma12
FROM price_spread p
LEFT JOIN stream_direction_features f ON f.area_id = p.area_id AND f.ts = p.ts
LEFT JOIN marginal d ON d.area_id = p.area_id AND d.ts = p.ts - INTERVAL 24 HOUR
LEFT JOIN marginal w ON w.area_id = p.area_id AND w.ts = p.ts - INTERVAL 168 HOUR
LEFT JOIN price_spread s ON s.area_id = p.area_id AND s.ts = p.ts - INTERVAL 24 HOUR
