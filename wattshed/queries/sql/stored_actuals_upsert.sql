-- uses: current_items
WITH feeds(feed, field, stored_feed) AS (
    VALUES ('marginal_price', 'systemMarginalPrice', 'smf'), ('balancing', 'net', 'net'),
        ('realtime_consumption', 'consumption', 'consumption')
), batch AS (
    SELECT area_id, stored_feed AS feed, ts, num[field] AS amount FROM current_items JOIN feeds USING (feed)
)
SELECT area_id, feed, ts, if(b.ts IS NULL, s.amount, b.amount) AS amount, s.amount AS old_amount,
    CASE
        WHEN b.ts IS NULL THEN 'kept'
        WHEN s.ts IS NULL THEN 'inserted'
        WHEN s.amount IS NOT DISTINCT FROM b.amount THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM (SELECT DISTINCT * FROM market_hours) s FULL JOIN batch b USING (area_id, feed, ts)
