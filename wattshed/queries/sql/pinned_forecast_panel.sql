-- uses: pinned_times
WITH panels AS (
    SELECT area_id, ts, CAST(issued_at AS DATE) AS issue_day,
        max(forecast) FILTER (feed = 'demand') AS demand_forecast,
        max(forecast) FILTER (feed = 'unlicensed_solar') AS unlicensed_solar_forecast,
        max(forecast) FILTER (feed = 'licensed_solar') AS licensed_solar_forecast,
        max(forecast) FILTER (feed = 'wind') AS wind_forecast,
        max(forecast) FILTER (feed = 'runofriver_hydro') AS runofriver_forecast
    FROM forecast_vintages JOIN pinned_times USING (feed)
    WHERE CAST(issued_at AS TIME) = issue_time AND CAST(ts AS DATE) - CAST(issued_at AS DATE) IN (0, 1)
    GROUP BY ALL
), trimmed AS (
    FROM panels QUALIFY row_number() OVER (PARTITION BY area_id, issue_day ORDER BY ts) > 1
)
FROM trimmed QUALIFY issue_day = max(issue_day) OVER (PARTITION BY area_id, ts)
