-- uses: current_items
SELECT area_id, feed, ts, field_name, num[field_name] AS number_value, txt[field_name] AS text_value
FROM (SELECT *, unnest(map_keys(num)) AS field_name FROM current_items)
WHERE feed IN ('generation_plan', 'realtime_generation', 'realtime_consumption') AND field_name <> 'date'
