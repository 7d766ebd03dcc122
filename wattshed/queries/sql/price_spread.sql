SELECT area_id, ts, CAST(ts AS DATE) AS day, smf, ptf, smf - ptf AS smf_ptf_diff
FROM (SELECT DISTINCT area_id, ts, amount AS ptf FROM market_hours WHERE feed = 'ptf')
LEFT JOIN (SELECT DISTINCT area_id, ts, amount AS smf FROM market_hours WHERE feed = 'smf') USING (area_id, ts)
