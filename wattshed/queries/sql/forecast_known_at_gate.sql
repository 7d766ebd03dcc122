-- uses: price_spread
SELECT area_id, ts, feed, issued_at, forecast, ptf
FROM forecast_vintages JOIN price_spread USING (area_id, ts)
WHERE forecast IS NOT NULL AND issued_at <= day - 1 + TIME '12:00'
QUALIFY row_number() OVER (PARTITION BY area_id, ts, feed ORDER BY issued_at DESC) = 1
