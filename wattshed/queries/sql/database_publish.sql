-- uses: good_market_responses, market_items
WITH feeds(feed, field, stored_feed) AS (
    VALUES ('realtime_generation', 'total', NULL), ('realtime_consumption', 'consumption', 'consumption'),
        ('marginal_price', 'systemMarginalPrice', 'smf')
), complete AS (
    SELECT area_id, run_id FROM good_market_responses JOIN feeds USING (feed)
    GROUP BY ALL HAVING count(DISTINCT feed) = 3
), fetched AS (
    SELECT feed AS table_name, area_id, ts, num[field] AS measure
    FROM market_items JOIN feeds USING (feed) SEMI JOIN complete USING (area_id, run_id)
    QUALIFY rank() OVER (PARTITION BY feed, area_id, ts ORDER BY fetched_at DESC, response_id DESC) = 1
), history AS (
    SELECT feeds.feed AS table_name, area_id, ts, amount FROM market_hours h JOIN feeds ON h.feed = stored_feed
), stored AS (
    FROM fetched UNION ALL FROM history ANTI JOIN fetched USING (table_name, area_id, ts)
)
SELECT table_name, area_id, CAST(ts AS DATE) AS day, count(*) AS n_rows, sum(measure) AS measure_sum
FROM stored
GROUP BY ALL
