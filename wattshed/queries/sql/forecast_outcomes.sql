SELECT DISTINCT v.*, h.amount AS actual,
    CAST(CAST(v.ts AS DATE) - CAST(issued_at AS DATE) AS INTEGER) AS lead_day
FROM forecast_vintages v JOIN market_hours h USING (area_id, ts)
WHERE h.feed = CASE v.feed WHEN 'demand' THEN 'consumption' WHEN 'wind' THEN 'wind_generation' END
    AND forecast IS NOT NULL AND amount IS NOT NULL
