-- uses: outage_notice_load, price_spread
WITH units AS (
    SELECT area_id, ts, unit_name, max(operator_power - capacity_at_case_time) AS loss
    FROM price_spread JOIN outage_notice_load USING (area_id)
    WHERE case_start < case_end AND case_start < ts + INTERVAL 1 HOUR AND case_end > ts
    GROUP BY ALL
)
SELECT area_id, ts, count(loss) AS n_units, coalesce(sum(loss), 0) AS lost_mw
FROM price_spread LEFT JOIN units USING (area_id, ts)
GROUP BY ALL
