-- uses: first_price_bands, price_spread
SELECT area_id, lead_day, day AS delivery_day, count(*) AS n_hours,
    count(*) FILTER (ptf < min_price) AS n_below, count(*) FILTER (ptf > max_price) AS n_above,
    avg(avg_price - ptf) AS bias, avg(abs(avg_price - ptf)) AS mae
FROM first_price_bands JOIN price_spread USING (area_id, ts)
WHERE ptf + min_price + avg_price + max_price IS NOT NULL
GROUP BY ALL
