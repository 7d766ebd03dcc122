-- uses: weather_demand_panel
WITH centred AS (
    SELECT area_id, consumption - avg(consumption) OVER same_hour AS y,
        if(min(temperature) OVER same_hour = max(temperature) OVER same_hour, 0,
            temperature - avg(temperature) OVER same_hour) AS x
    FROM weather_demand_panel
    WHERE temperature IS NOT NULL AND consumption IS NOT NULL
    WINDOW same_hour AS (PARTITION BY area_id, hour(ts))
), slopes AS (
    SELECT area_id, sum(x * y) / nullif(sum(x * x), 0) AS mw_per_degree FROM centred GROUP BY ALL
)
SELECT area_id, count(*) AS n_hours, mw_per_degree, sqrt(avg((y - coalesce(mw_per_degree, 0) * x) ** 2)) AS rmse
FROM centred JOIN slopes USING (area_id)
GROUP BY ALL
