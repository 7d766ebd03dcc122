-- uses: good_vendor_responses, vendor_records
WITH feeds AS (
    SELECT unnest(
        ['price', 'unlicensed_solar', 'licensed_solar', 'wind', 'dam_hydro', 'runofriver_hydro', 'demand']
    ) AS feed
), records AS (
    SELECT *, num['forecast'] AS forecast FROM vendor_records JOIN feeds USING (feed)
), accepted AS (
    SELECT area_id, run_id FROM good_vendor_responses JOIN feeds USING (feed)
    GROUP BY ALL HAVING count(DISTINCT feed) = 7
    EXCEPT
    SELECT area_id, run_id FROM records WHERE feed <> 'price' AND (forecast IS NULL OR forecast <> floor(forecast))
), batch AS (
    SELECT area_id, feed, ts, forecast, response_id FROM records SEMI JOIN accepted USING (area_id, run_id)
    QUALIFY rank() OVER (PARTITION BY area_id, feed, ts ORDER BY fetched_at DESC, response_id DESC) = 1
)
FROM batch
UNION ALL
SELECT *, NULL FROM forecast_hours ANTI JOIN batch USING (area_id, feed, ts)
