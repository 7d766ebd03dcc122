-- uses: price_spread, generation_mix, system_direction_splice, daily_outage
SELECT area_id, ts, demand, wind, hydro, solar, smf, ptf, smf_ptf_diff, failure_mw, system_direction,
    CAST(day IN (SELECT cal_day FROM calendar_days WHERE kind = 'holiday') AS DOUBLE) AS is_holiday,
    nullif(CAST(day IN (SELECT cal_day FROM calendar_days WHERE kind = 'fasting') AS DOUBLE), 0) AS is_fasting
FROM price_spread
LEFT JOIN generation_mix USING (area_id, ts)
LEFT JOIN system_direction_splice USING (area_id, ts)
LEFT JOIN (SELECT area_id, failure_day AS day, failure_mw FROM daily_outage) USING (area_id, day)
