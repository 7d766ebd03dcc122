-- uses: good_market_responses, market_items, offers_by_run
WITH complete AS (
    SELECT area_id, run_id FROM good_market_responses
    WHERE feed IN (
        'balancing', 'offer_independent', 'offer_block', 'offer_submitted', 'offer_cleared', 'offer_flexible',
        'generation_plan', 'available_capacity', 'reserve_amount', 'reserve_price'
    )
    GROUP BY ALL HAVING count(DISTINCT feed) = 10
), loaded AS (
    SELECT 'sales_offer' AS table_name, area_id, run_id, ts, fetched_at, response_id, matched_hourly_sales AS measure
    FROM offers_by_run
    UNION ALL
    SELECT if(feed = 'balancing', 'yal', feed), area_id, run_id, ts, fetched_at, response_id,
        CASE feed
            WHEN 'balancing' THEN num['yal0'] + num['yal1'] + num['yal2']
            WHEN 'reserve_amount' THEN num['amount']
            WHEN 'reserve_price' THEN num['price']
            ELSE num['total']
        END
    FROM market_items
    WHERE feed IN ('balancing', 'generation_plan', 'available_capacity', 'reserve_amount', 'reserve_price')
), stored AS (
    SELECT * FROM loaded SEMI JOIN complete USING (area_id, run_id)
    QUALIFY rank() OVER (PARTITION BY table_name, area_id, ts ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT table_name, area_id, CAST(ts AS DATE) AS day, count(*) AS n_rows, sum(measure) AS measure_sum
FROM stored
GROUP BY ALL
