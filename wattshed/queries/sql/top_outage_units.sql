-- uses: unit_day_losses
SELECT area_id,
    CAST(row_number() OVER (PARTITION BY area_id ORDER BY sum(lost_mw) DESC, unit_name) AS INTEGER) AS rank_no,
    unit_name, count(*) AS n_days, sum(lost_mw) AS lost_mw_days
FROM unit_day_losses
WHERE unit_name IS NOT NULL AND lost_mw IS NOT NULL
GROUP BY area_id, unit_name
QUALIFY rank_no <= 5
