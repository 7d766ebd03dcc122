-- uses: market_items
SELECT * FROM market_items
QUALIFY rank() OVER (PARTITION BY area_id, feed, ts ORDER BY fetched_at DESC, response_id DESC) = 1
