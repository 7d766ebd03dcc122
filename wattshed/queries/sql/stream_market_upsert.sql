-- uses: latest_items
WITH feeds(feed, field) AS (
    VALUES ('balancing', 'net'), ('realtime_generation', 'total'), ('realtime_consumption', 'consumption'),
        ('marginal_price', 'systemMarginalPrice')
)
SELECT area_id, feed, ts, num[field] AS amount, response_id, fetched_at FROM latest_items JOIN feeds USING (feed)
