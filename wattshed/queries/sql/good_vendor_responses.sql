SELECT DISTINCT * FROM vendor_responses
WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END
