-- uses: curve_runs
WITH days AS (
    SELECT area_id, CAST(ts AS DATE) AS day, count(*) AS n_before,
        count(DISTINCT (ts, price, supply, demand)) AS n_distinct
    FROM curve_points
    GROUP BY ALL
)
SELECT area_id, day, n_before, if(day <= expired_day, n_before, 0) AS n_expired,
    if(day <= expired_day, 0, n_before - n_distinct) AS n_repeated, if(day <= expired_day, 0, n_distinct) AS n_after
FROM days LEFT JOIN (SELECT area_id, max(expired_day) AS expired_day FROM curve_runs GROUP BY ALL) USING (area_id)
