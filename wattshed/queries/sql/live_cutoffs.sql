-- uses: good_market_responses
SELECT area_id, response_id, CAST(fetched_at AS DATE) - 1 AS cutoff
FROM good_market_responses
WHERE feed = 'live_balancing'
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY fetched_at DESC, response_id DESC) = 1
