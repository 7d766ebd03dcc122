WITH hours AS (SELECT DISTINCT * FROM forecast_hours)
SELECT area_id, ts, d.forecast AS demand, w.forecast AS wind, h.forecast + r.forecast AS hydro,
    u.forecast + l.forecast AS solar
FROM (FROM hours WHERE feed = 'demand') d
JOIN (FROM hours WHERE feed = 'wind') w USING (area_id, ts)
JOIN (FROM hours WHERE feed = 'dam_hydro') h USING (area_id, ts)
JOIN (FROM hours WHERE feed = 'runofriver_hydro') r USING (area_id, ts)
JOIN (FROM hours WHERE feed = 'unlicensed_solar') u USING (area_id, ts)
JOIN (FROM hours WHERE feed = 'licensed_solar') l USING (area_id, ts)
