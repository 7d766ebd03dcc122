-- uses: forecast_outcomes
SELECT area_id, feed, CAST(6 * floor(epoch(ts - issued_at) / 21600) AS INTEGER) AS lead_hours,
    count(*) AS n_pairs, avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ** 2)) AS rmse
FROM forecast_outcomes
WHERE ts >= issued_at
GROUP BY ALL
