-- uses: complete_points, price_spread
SELECT area_id, ts, count(*) AS n_points, min(price) FILTER (supply >= demand) AS clearing_price,
    first(demand ORDER BY price, demand DESC) FILTER (supply >= demand) AS cleared_volume, ptf
FROM complete_points LEFT JOIN price_spread USING (area_id, ts)
GROUP BY ALL
