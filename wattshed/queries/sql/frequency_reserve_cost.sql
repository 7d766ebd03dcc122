-- uses: current_items
SELECT area_id, ts, amount, price, amount * price AS cost,
    sum(amount * price) OVER (PARTITION BY area_id, CAST(ts AS DATE)) AS day_cost
FROM (SELECT area_id, ts, num['amount'] AS amount FROM current_items WHERE feed = 'reserve_amount')
FULL JOIN (SELECT area_id, ts, num['price'] AS price FROM current_items WHERE feed = 'reserve_price')
    USING (area_id, ts)
