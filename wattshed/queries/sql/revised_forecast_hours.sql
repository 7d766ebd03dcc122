-- uses: rejected_runs, job_feeds, vendor_records
-- The stored forecasts after the load: each hour's last record in the newest response of an accepted run.
WITH revised AS (
    SELECT area_id, feed, ts, num['forecast'] AS forecast
    FROM vendor_records JOIN job_feeds USING (feed) ANTI JOIN rejected_runs USING (area_id, run_id, job)
    QUALIFY row_number() OVER (PARTITION BY area_id, feed, ts ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
FROM forecast_hours ANTI JOIN revised USING (area_id, feed, ts)
UNION ALL
FROM revised
