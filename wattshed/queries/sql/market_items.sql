-- uses: market_entries
-- num and txt map each field to its value if that is a JSON number or a JSON string.
SELECT *,
    map_from_entries([
        (k, TRY_CAST(CAST(json_extract(item, '$."' || k || '"') AS VARCHAR) AS DOUBLE)) FOR k IN json_keys(item)
    ]) AS num,
    map_from_entries([
        (k, json_extract_string(item, '$."' || k || '"'))
        FOR k IN json_keys(item) IF json_type(item, '$."' || k || '"') = 'VARCHAR'
    ]) AS txt
FROM market_entries
WHERE ts IS NOT NULL
