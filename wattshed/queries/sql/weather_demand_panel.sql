-- uses: weather_hours
WITH newest AS (
    FROM weather_hours
    QUALIFY row_number() OVER (PARTITION BY area_id, site_no, ts_utc ORDER BY fetched_at DESC, block_id DESC) = 1
), means AS (
    SELECT area_id, ts_utc + INTERVAL 3 HOUR AS ts, count(*) AS n_sites, avg(temperature) AS temperature,
        avg(cloud_cover) AS cloud_cover, avg(wind_speed) AS wind_speed
    FROM newest
    GROUP BY ALL
)
FROM means
LEFT JOIN (SELECT DISTINCT area_id, ts, amount AS consumption FROM market_hours WHERE feed = 'consumption')
    USING (area_id, ts)
LEFT JOIN (SELECT DISTINCT area_id, ts, forecast AS demand_forecast FROM forecast_hours WHERE feed = 'demand')
    USING (area_id, ts)
