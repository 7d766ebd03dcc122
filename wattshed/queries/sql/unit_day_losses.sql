-- uses: outage_notice_load
WITH kept AS (
    FROM outage_notice_load
    QUALIFY row_number() OVER (
        PARTITION BY area_id, unit_name, CAST(case_start AS DATE)
        ORDER BY case_end DESC NULLS FIRST, operator_power DESC NULLS LAST, capacity_at_case_time NULLS LAST
    ) = 1
), covered AS (
    SELECT *, unnest(generate_series(CAST(case_start AS DATE), CAST(case_end AS DATE), INTERVAL 1 DAY)) AS midnight
    FROM kept
)
SELECT area_id, CAST(midnight AS DATE) AS failure_day, unit_name,
    max(operator_power) - max(capacity_at_case_time) AS lost_mw
FROM covered
GROUP BY ALL
