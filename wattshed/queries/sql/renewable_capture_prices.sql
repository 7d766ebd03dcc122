-- uses: price_spread
SELECT area_id, feed, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS n_hours,
    sum(forecast) AS volume_mwh, avg(ptf) AS base_price,
    sum(forecast * ptf) / nullif(volume_mwh, 0) AS capture_price,
    capture_price / nullif(base_price, 0) AS capture_rate
FROM (SELECT DISTINCT * FROM forecast_hours) JOIN price_spread USING (area_id, ts)
WHERE feed IN ('wind', 'unlicensed_solar', 'licensed_solar', 'dam_hydro', 'runofriver_hydro')
    AND forecast IS NOT NULL AND ptf IS NOT NULL
GROUP BY area_id, feed, week_start
