WITH grid AS (
    SELECT area_id, feed, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM market_hours
    GROUP BY area_id, feed
), lacking AS (
    SELECT grid.*, h.ts AS stored_ts,
        grid.ts - to_hours(row_number() OVER (PARTITION BY area_id, feed ORDER BY grid.ts)) AS stretch
    FROM grid LEFT JOIN (SELECT DISTINCT * FROM market_hours) h USING (area_id, feed, ts)
    WHERE amount IS NULL
)
SELECT area_id, feed, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_hours, count(stored_ts) AS n_null
FROM lacking
GROUP BY area_id, feed, stretch
