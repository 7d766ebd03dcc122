-- uses: good_vendor_responses
-- num maps each field to its value if that is a JSON number or plain decimal text.
WITH elements AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT * EXCLUDE (body), json_extract(body, '$.data[*]') AS entries FROM good_vendor_responses)
), dated AS (
    SELECT *, json_extract_string(entry, '$."From yyyy-mm-dd hh:mm"') AS starts,
        try_strptime(starts, '%Y-%m-%d %H:%M') AS ts
    FROM elements
)
SELECT *,
    map_from_entries([
        (k, TRY_CAST(regexp_replace(
            CAST(json_extract(entry, '$."' || k || '"') AS VARCHAR), '^"(-?\d+(\.\d+)?)"$', '\1'
        ) AS DOUBLE))
        FOR k IN json_keys(entry)
    ]) AS num
FROM dated
WHERE strftime(ts, '%Y-%m-%d %H:%M') = starts
