-- uses: rejected_runs, job_feeds, vendor_records, vendor_measures_scan
WITH records AS (
    SELECT area_id, run_id, feed, ts, fetched_at, response_id, place AS record_no
    FROM vendor_records SEMI JOIN (FROM job_feeds WHERE job = 'latest_forecast') USING (feed)
), rejected AS (
    SELECT area_id, run_id FROM rejected_runs WHERE job = 'latest_forecast'
    UNION
    SELECT r.area_id, run_id FROM records r JOIN vendor_measures_scan USING (response_id, record_no)
    WHERE r.feed <> 'price' AND (amount = floor(amount)) IS NOT TRUE
), batch AS (
    FROM records ANTI JOIN rejected USING (area_id, run_id)
    QUALIFY rank() OVER (PARTITION BY area_id, feed, ts ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT area_id, feed, ts, column_name, amount, response_id
FROM vendor_measures_scan SEMI JOIN batch USING (response_id, record_no)
UNION ALL
SELECT area_id, feed, ts,
    CASE feed
        WHEN 'unlicensed_solar' THEN 'unlicensed'
        WHEN 'licensed_solar' THEN 'licensed'
        WHEN 'dam_hydro' THEN 'conventional'
        WHEN 'runofriver_hydro' THEN 'runofriver'
        ELSE feed
    END || '_forecast',
    forecast, NULL
FROM forecast_hours ANTI JOIN batch USING (area_id, feed, ts)
