WITH tries AS (
    SELECT *, if(feed = 'live_balancing', 3, 5) AS allowed,
        row_number() OVER (PARTITION BY area_id, run_id, feed, page_no ORDER BY attempt, response_id) AS turn
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM market_responses)
), endings AS (
    SELECT area_id, run_id, feed, page_no, allowed,
        min({'turn': turn, 'status': http_status, 'id': response_id}) FILTER (
            turn <= allowed AND (http_status = 200 OR (feed = 'curve_page' AND http_status <> 429))
        ) AS ending
    FROM tries
    GROUP BY ALL
)
SELECT area_id, run_id, feed, page_no,
    CASE WHEN ending.status = 200 THEN 'ok' WHEN feed = 'curve_page' THEN 'skipped' ELSE 'failed' END AS outcome,
    CAST(coalesce(ending.turn, allowed) AS INTEGER) AS tries,
    CAST(if(feed = 'curve_page', 5 * waits * (waits + 1) // 2, 5 * waits) AS INTEGER) AS wait_seconds,
    CASE WHEN ending.status = 200 THEN ending.id END AS response_id
FROM (SELECT *, coalesce(ending.turn - 1, allowed) AS waits FROM endings)
