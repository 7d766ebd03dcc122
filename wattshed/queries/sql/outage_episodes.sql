-- uses: outage_notice_load
-- An episode begins at every start that no earlier notice reaches.
WITH timed AS (
    FROM outage_notice_load WHERE unit_name IS NOT NULL AND case_start < case_end
), beginnings AS (
    SELECT DISTINCT area_id, unit_name, case_start AS episode_start
    FROM timed n
    WHERE NOT EXISTS (
        FROM timed e
        WHERE e.area_id = n.area_id AND e.unit_name = n.unit_name
            AND e.case_start < n.case_start AND e.case_end >= n.case_start
    )
)
SELECT n.area_id, n.unit_name, episode_start, max(case_end) AS episode_end, count(*) AS n_notices,
    max(operator_power - capacity_at_case_time) AS max_lost_mw
FROM timed n
ASOF JOIN beginnings b ON n.area_id = b.area_id AND n.unit_name = b.unit_name AND case_start >= episode_start
GROUP BY ALL
