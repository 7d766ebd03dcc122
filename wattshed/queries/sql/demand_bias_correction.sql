-- uses: forecast_outcomes
WITH pairs AS (
    FROM forecast_outcomes WHERE feed = 'demand'
), lines AS (
    SELECT area_id, lead_day, if(min(forecast) = max(forecast), 1, regr_slope(actual, forecast)) AS slope,
        avg(actual) - slope * avg(forecast) AS intercept
    FROM pairs
    GROUP BY area_id, lead_day
)
SELECT area_id, lead_day, count(*) AS n_pairs, intercept, slope,
    sqrt(avg((forecast - actual) ** 2)) AS rmse_before,
    sqrt(avg((intercept + slope * forecast - actual) ** 2)) AS rmse_after
FROM pairs JOIN lines USING (area_id, lead_day)
GROUP BY ALL
