-- uses: winning_site_values
WITH codes AS (
    SELECT TRY_CAST(code AS DOUBLE) AS reading,
        json_extract_string(body, '$."' || code || '".day.description') AS description
    FROM (SELECT body, unnest(json_keys(body)) AS code FROM weather_codes WHERE file_name = 'conditions.json')
), decoded AS (
    SELECT area_id, ts_utc, site_no, description
    FROM winning_site_values LEFT JOIN codes USING (reading)
    WHERE table_name = 'code'
)
FROM decoded
PIVOT (
    max(description)
    FOR site_no IN (1 AS site_1, 2 AS site_2, 3 AS site_3, 4 AS site_4, 5 AS site_5, 6 AS site_6, 7 AS site_7)
)
