-- uses: known_net
WITH recent AS (
    SELECT area_id, r.ts + INTERVAL 1 HOUR AS ts, e.net, date_diff('hour', e.ts, r.ts) + 1 AS age
    FROM known_net r JOIN known_net e USING (area_id)
    WHERE e.ts BETWEEN r.ts - INTERVAL 11 HOUR AND r.ts
)
SELECT area_id, ts, max(net) FILTER (age = 1) AS system_direction_lag1,
    if(count(*) FILTER (age <= 3) = 3, avg(net) FILTER (age <= 3), NULL) AS system_direction_ma3,
    if(count(*) FILTER (age <= 6) = 6, avg(net) FILTER (age <= 6), NULL) AS system_direction_ma6,
    if(count(*) = 12, avg(net), NULL) AS system_direction_ma12
FROM recent
GROUP BY ALL
