-- uses: complete_points, daily_outage
SELECT area_id, ts, failure_mw, min(price) FILTER (supply >= demand) AS clearing_price,
    min(price) FILTER (supply + failure_mw > demand - 0.000001) AS restored_price,
    clearing_price - restored_price AS price_impact
FROM complete_points JOIN daily_outage USING (area_id)
WHERE failure_day = CAST(ts AS DATE) AND failure_mw IS NOT NULL
GROUP BY area_id, ts, failure_mw
