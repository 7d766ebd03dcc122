-- A null last day stands for the last auction day, or for the start of the run in the case of notices.
WITH windows(job, feed, first_day, last_day) AS (
    VALUES ('daily_market', 'balancing', -8, -1), ('daily_market', 'offer_independent', -7, NULL),
        ('daily_market', 'offer_block', -7, NULL), ('daily_market', 'offer_submitted', -7, NULL),
        ('daily_market', 'offer_cleared', -7, NULL), ('daily_market', 'offer_flexible', -7, NULL),
        ('daily_market', 'generation_plan', -7, NULL), ('daily_market', 'available_capacity', 0, 1),
        ('daily_market', 'reserve_amount', 1, 1), ('daily_market', 'reserve_price', 1, 1),
        ('hourly_market', 'realtime_generation', -7, 1), ('hourly_market', 'realtime_consumption', -7, 0),
        ('hourly_market', 'marginal_price', -7, 0), ('hourly_market', 'market_messages', -7, NULL),
        ('backtest', 'live_balancing', -1, 0)
), runs AS (
    SELECT *, started_utc + INTERVAL 3 HOUR AS started, CAST(CAST(started AS DATE) AS TIMESTAMP) AS today,
        today + to_days(if(hour(started) >= 14, 1, 0)) AS auction
    FROM load_runs
), requests AS (
    SELECT run_id, feed, 0 AS page_no, area_id, today + to_days(first_day) AS opens,
        coalesce(today + to_days(last_day), if(feed = 'market_messages', started, auction)) AS closes
    FROM runs JOIN windows USING (job)
    UNION ALL
    SELECT run_id, 'curve_page', CAST(page AS INTEGER), area_id, auction + to_hours(page), auction + to_hours(page)
    FROM (SELECT *, unnest(range(24)) AS page FROM runs WHERE job = 'curves')
)
SELECT run_id, feed, page_no, area_id, strftime(opens, '%Y-%m-%dT%H:%M:%S+03:00') AS window_start,
    strftime(closes, '%Y-%m-%dT%H:%M:%S+03:00') AS window_end
FROM requests
