-- uses: curve_runs, market_items
WITH ever_stored AS (
    SELECT *, 0 AS turn FROM curve_points
    UNION ALL
    SELECT area_id, ts, num['price'], num['supply'], num['demand'], turn
    FROM market_items JOIN curve_runs USING (area_id, run_id)
    WHERE feed = 'curve_page'
)
SELECT area_id, ts, count(*) AS n_points, sum(price) AS price_sum, sum(supply) AS supply_sum,
    sum(demand) AS demand_sum
FROM ever_stored p
WHERE NOT EXISTS (
    FROM curve_runs r WHERE r.area_id = p.area_id AND r.turn > p.turn AND r.expired_day = CAST(p.ts AS DATE)
)
GROUP BY ALL
