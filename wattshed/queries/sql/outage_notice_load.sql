WITH parsed AS (
    SELECT area_id, org_name, unit_name,
        try_strptime(
            regexp_extract(
                COLUMNS('case_(start|end)'), '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d)(Z|[+-]\d\d:\d\d)?$', 1
            ),
            '%Y-%m-%dT%H:%M:%S'
        ) AS '\0',
        operator_power, capacity_at_case_time, fetched_at
    FROM outage_notices
)
SELECT * EXCLUDE (fetched_at), min(fetched_at) AS first_fetched_at FROM parsed GROUP BY ALL
