-- uses: good_market_responses, market_entries
WITH counted AS (
    SELECT response_id, count(*) AS entries, count(ts) AS items, count(DISTINCT ts) AS hours,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM market_entries
    GROUP BY ALL
)
SELECT response_id, area_id, feed,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN response_id NOT IN (SELECT response_id FROM good_market_responses) THEN 'malformed'
        WHEN entries IS NULL THEN 'empty'
        WHEN items < entries THEN 'bad_entries'
        WHEN hours < items AND feed <> 'curve_page' THEN 'repeated_hours'
        ELSE 'ok'
    END AS verdict,
    coalesce(entries, 0) AS n_entries, coalesce(items, 0) AS n_items, coalesce(hours, 0) AS n_hours,
    first_ts, last_ts
FROM (SELECT DISTINCT * EXCLUDE (body) FROM market_responses) LEFT JOIN counted USING (response_id)
