-- uses: job_feeds, good_market_responses, good_vendor_responses, vendor_records
WITH needs AS (
    SELECT job, feed FROM job_feeds
), runs AS (
    SELECT area_id, run_id, job FROM market_responses JOIN needs USING (feed) WHERE job <> 'latest_forecast'
    UNION
    SELECT area_id, run_id, job FROM vendor_responses JOIN needs USING (feed) WHERE job = 'latest_forecast'
), faults AS (
    SELECT area_id, run_id, job, 'no good response: ' AS fault, feed
    FROM runs JOIN needs USING (job)
    ANTI JOIN good_market_responses USING (area_id, run_id, feed)
    ANTI JOIN good_vendor_responses USING (area_id, run_id, feed)
    UNION
    SELECT area_id, run_id, job, 'not whole numbers: ', feed
    FROM vendor_records JOIN needs USING (feed)
    WHERE job = 'latest_forecast' AND feed <> 'price' AND (num['forecast'] = floor(num['forecast'])) IS NOT TRUE
)
SELECT area_id, run_id, job, string_agg(fault || feeds, '; ' ORDER BY fault) AS reason
FROM (SELECT * EXCLUDE (feed), string_agg(feed, ', ' ORDER BY feed) AS feeds FROM faults GROUP BY ALL)
GROUP BY ALL
