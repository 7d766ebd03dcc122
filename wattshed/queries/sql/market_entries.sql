-- uses: good_market_responses
-- Every element of every items array; ts is null unless the element is an item.
WITH arrays AS (
    SELECT * EXCLUDE (body), json_extract(body, '$.items[*]') AS entries FROM good_market_responses
), elements AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS item, generate_subscripts(entries, 1) AS place FROM arrays
)
SELECT *,
    CASE WHEN regexp_full_match(
        json_extract_string(item, '$.date'), '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?'
    ) THEN try_strptime(left(json_extract_string(item, '$.date'), 19), '%Y-%m-%dT%H:%M:%S') END AS ts
FROM elements
