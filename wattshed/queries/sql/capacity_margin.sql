-- uses: current_items
SELECT area_id, ts, capacity, demand, reserve, capacity - demand - coalesce(reserve, 0) AS margin,
    margin / nullif(demand, 0) AS margin_ratio
FROM (SELECT area_id, ts, num['total'] AS capacity FROM current_items WHERE feed = 'available_capacity')
LEFT JOIN (SELECT DISTINCT area_id, ts, forecast AS demand FROM forecast_hours WHERE feed = 'demand')
    USING (area_id, ts)
LEFT JOIN (SELECT area_id, ts, num['amount'] AS reserve FROM current_items WHERE feed = 'reserve_amount')
    USING (area_id, ts)
