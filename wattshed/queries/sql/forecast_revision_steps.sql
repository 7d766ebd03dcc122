WITH vintages AS (
    SELECT DISTINCT * FROM forecast_vintages
), issues AS (
    SELECT *, lag(issued_at) OVER (PARTITION BY area_id, feed ORDER BY issued_at) AS previous_issued_at
    FROM (SELECT DISTINCT area_id, feed, issued_at FROM vintages)
), changes AS (
    SELECT area_id, feed, ts, later.issued_at, earlier.issued_at AS previous_issued_at,
        later.forecast - earlier.forecast AS change
    FROM vintages later JOIN vintages earlier USING (area_id, feed, ts)
    WHERE change IS NOT NULL
)
SELECT area_id, feed, issued_at, previous_issued_at, count(change) AS n_hours, avg(change) AS mean_change,
    max(abs(change)) AS max_abs_change, first(ts ORDER BY abs(change) DESC, ts) AS max_change_ts
FROM issues LEFT JOIN changes USING (area_id, feed, issued_at, previous_issued_at)
GROUP BY ALL
