-- uses: good_market_responses, market_items
WITH hours AS (
    SELECT response_id, area_id, feed, ts, fetched_at, count(*) AS n FROM market_items GROUP BY ALL
), steps AS (
    SELECT response_id, n, lag(n) OVER (PARTITION BY area_id, feed, ts ORDER BY fetched_at, response_id) AS held
    FROM hours
)
SELECT response_id, area_id, feed,
    CAST(coalesce(sum(held), 0) AS BIGINT) AS rows_deleted,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_inserted,
    count(n) - count(held) AS new_hours
FROM good_market_responses LEFT JOIN steps USING (response_id)
WHERE feed NOT IN ('curve_page', 'live_balancing')
GROUP BY ALL
