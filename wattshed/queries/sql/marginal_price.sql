-- uses: latest_items
SELECT area_id, ts, num['systemMarginalPrice'] AS system_marginal_price
FROM latest_items
WHERE feed = 'marginal_price'
