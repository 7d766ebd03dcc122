-- uses: known_net
WITH hours AS (
    SELECT *, CASE sign(net) WHEN 1 THEN 'deficit' WHEN -1 THEN 'surplus' ELSE 'balanced' END AS direction,
        ts - to_hours(row_number() OVER (PARTITION BY area_id, sign(net) ORDER BY ts)) AS spell
    FROM known_net
    LEFT JOIN (SELECT DISTINCT area_id, ts, amount AS smf FROM market_hours WHERE feed = 'smf') USING (area_id, ts)
)
SELECT area_id, min(ts) AS first_ts, max(ts) AS last_ts, direction, count(*) AS n_hours,
    sum(net) AS energy_mwh, max(abs(net)) AS peak_mw, avg(smf) AS mean_smf
FROM hours
GROUP BY area_id, direction, spell
