SELECT area_id, feed, ts, issued_at, forecast, lead(issued_at) OVER newest_first AS previous_issued_at,
    lead(forecast) OVER newest_first AS previous_forecast
FROM (SELECT DISTINCT * FROM forecast_vintages)
WINDOW newest_first AS (PARTITION BY area_id, feed, ts ORDER BY issued_at DESC)
QUALIFY row_number() OVER newest_first = 1
