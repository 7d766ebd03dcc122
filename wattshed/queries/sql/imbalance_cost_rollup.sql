-- uses: known_net, price_spread
WITH hours AS (
    SELECT *, CAST(date_trunc('week', ts) AS DATE) AS week_start,
        CASE WHEN hour(ts) <= 9 THEN 'off-peak1' WHEN hour(ts) <= 17 THEN 'off-peak2' ELSE 'peak' END AS band
    FROM known_net JOIN price_spread USING (area_id, ts)
    WHERE smf_ptf_diff IS NOT NULL
)
SELECT
    CASE WHEN area_id IS NULL THEN 'all' WHEN week_start IS NULL THEN 'area' WHEN band IS NULL THEN 'week'
        ELSE 'band' END AS level,
    area_id, week_start, band, count(*) AS n_hours, sum(greatest(net, 0)) AS deficit_mwh,
    sum(greatest(-net, 0)) AS surplus_mwh, sum(net * smf_ptf_diff) AS cost
FROM hours
GROUP BY ROLLUP (area_id, week_start, band)
HAVING count(*) > 0
