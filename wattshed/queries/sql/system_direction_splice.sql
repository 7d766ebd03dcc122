-- uses: live_cutoffs, market_items
WITH live AS (
    SELECT area_id, ts, last(num['net'] ORDER BY place) AS system_direction
    FROM market_items JOIN live_cutoffs USING (area_id, response_id)
    WHERE ts >= cutoff
    GROUP BY ALL
)
SELECT *, 'live' AS source FROM live
QUALIFY (ts > max(ts) FILTER (system_direction <> 0) OVER (PARTITION BY area_id)) IS NOT TRUE
UNION ALL
SELECT DISTINCT area_id, ts, amount, 'stored'
FROM market_hours JOIN live_cutoffs USING (area_id)
WHERE feed = 'net' AND ts < cutoff
