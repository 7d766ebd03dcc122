-- uses: rejected_runs, market_items
-- The stored history after the market loads: each hour's last item in the newest response of a complete run.
WITH revised AS (
    SELECT area_id, if(feed = 'balancing', 'net', 'smf') AS stored_feed, ts,
        num[if(feed = 'balancing', 'net', 'systemMarginalPrice')] AS amount
    FROM (SELECT *, if(feed = 'balancing', 'daily_market', 'hourly_market') AS job FROM market_items)
    ANTI JOIN rejected_runs USING (area_id, run_id, job)
    WHERE feed IN ('balancing', 'marginal_price')
    QUALIFY row_number() OVER (PARTITION BY area_id, feed, ts ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
FROM market_hours h ANTI JOIN revised r ON (h.area_id, h.feed, h.ts) = (r.area_id, r.stored_feed, r.ts)
UNION ALL
FROM revised
