-- uses: market_items
WITH feeds(feed, field) AS (
    VALUES ('balancing', 'net'), ('marginal_price', 'systemMarginalPrice'), ('realtime_consumption', 'consumption')
), shown AS (
    SELECT area_id, feed, ts, fetched_at, response_id, num[field] AS amount
    FROM market_items JOIN feeds USING (feed)
    QUALIFY place = max(place) OVER (PARTITION BY response_id, ts)
), openers AS (
    SELECT *, row_number() OVER fetches AS turn, count(*) OVER (PARTITION BY area_id, feed, ts) AS turns
    FROM shown
    WINDOW fetches AS (PARTITION BY area_id, feed, ts ORDER BY fetched_at, response_id)
    QUALIFY turn = 1 OR amount IS DISTINCT FROM lag(amount) OVER fetches
)
SELECT area_id, feed, ts, CAST(row_number() OVER versions AS INTEGER) AS version, amount,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
    coalesce(lead(turn) OVER versions, turns + 1) - turn AS n_responses
FROM openers
WINDOW versions AS (PARTITION BY area_id, feed, ts ORDER BY turn)
