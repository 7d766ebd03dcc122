-- uses: job_feeds, good_market_responses, market_entries, good_vendor_responses, vendor_records
WITH fetches AS (
    SELECT area_id, run_id, feed, response_id, fetched_at,
        (SELECT max(ts) FROM market_entries e WHERE e.response_id = r.response_id) AS last_ts, false AS is_spoilt
    FROM good_market_responses r
    UNION ALL
    SELECT area_id, run_id, feed, response_id, fetched_at,
        (SELECT max(ts) FROM vendor_records e WHERE e.response_id = r.response_id),
        feed <> 'price' AND response_id IN (
            SELECT response_id FROM vendor_records WHERE (num['forecast'] = floor(num['forecast'])) IS NOT TRUE
        )
    FROM good_vendor_responses r
), backtests AS (
    SELECT run_id AS backtest_id, area_id, started_utc + INTERVAL 3 HOUR AS as_of FROM load_runs WHERE job = 'backtest'
), loaded AS (
    FROM backtests JOIN fetches USING (area_id) JOIN job_feeds USING (feed)
    WHERE fetched_at <= as_of
    WINDOW own_run AS (PARTITION BY backtest_id, run_id, job)
    QUALIFY count(DISTINCT feed) OVER own_run = n_feeds AND NOT bool_or(is_spoilt) OVER own_run AND last_ts IS NOT NULL
), wanted AS (
    SELECT *, unnest([
        'balancing', 'marginal_price', 'unlicensed_solar', 'licensed_solar', 'wind', 'dam_hydro', 'runofriver_hydro',
        'demand'
    ]) AS feed
    FROM backtests
)
SELECT backtest_id AS run_id, feed, area_id, as_of, last(response_id ORDER BY fetched_at, response_id) AS response_id,
    (epoch_us(as_of) - epoch_us(max(fetched_at))) / 6e7 AS age_minutes, max(last_ts) AS last_ts
FROM wanted LEFT JOIN loaded USING (backtest_id, area_id, as_of, feed)
GROUP BY backtest_id, feed, area_id, as_of
