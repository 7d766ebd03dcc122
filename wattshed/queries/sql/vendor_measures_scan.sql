-- uses: vendor_records
SELECT response_id, CAST(place AS INTEGER) AS record_no,
    CASE feed
        WHEN 'unlicensed_solar' THEN 'unlicensed'
        WHEN 'licensed_solar' THEN 'licensed'
        WHEN 'dam_hydro' THEN 'conventional'
        WHEN 'runofriver_hydro' THEN 'runofriver'
        ELSE feed
    END || '_' || regexp_replace(field, '[ :]', '-', 'g') AS column_name,
    area_id, feed, ts, num[field] AS amount
FROM (SELECT *, unnest(map_keys(num)) AS field FROM vendor_records)
WHERE NOT (field LIKE 'From %' OR field LIKE 'To %' OR field LIKE 'UTC offset%' OR field LIKE '% RUN')
