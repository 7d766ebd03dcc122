SELECT DISTINCT response_id, run_id, area_id, feed, page_no, fetched_at, body
FROM market_responses
WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
