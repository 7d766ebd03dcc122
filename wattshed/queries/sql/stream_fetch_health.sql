WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM market_responses)
)
SELECT feed, window_start, count(*) AS n_tries, count(*) FILTER (http_status = 200) AS n_ok,
    count(*) FILTER (http_status = 429) AS n_throttled, count(*) - count(http_status) AS n_network,
    n_tries - n_ok - n_throttled - n_network AS n_other
FROM placed
GROUP BY feed, window_start
