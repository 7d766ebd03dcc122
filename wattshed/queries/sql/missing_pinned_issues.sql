-- uses: pinned_times
WITH due AS (
    SELECT DISTINCT area_id, feed, CAST(started_utc + INTERVAL 3 HOUR AS DATE) + issue_time AS due_at
    FROM load_runs JOIN (SELECT 'pinned_forecast' AS job, * FROM pinned_times) USING (job)
), nearest AS (
    SELECT area_id, feed, due_at,
        first(issued_at ORDER BY abs(epoch_us(issued_at) - epoch_us(due_at)), issued_at) AS nearest_issued_at
    FROM due LEFT JOIN (SELECT DISTINCT area_id, feed, issued_at FROM forecast_vintages) USING (area_id, feed)
    GROUP BY ALL
)
SELECT *, epoch(nearest_issued_at - due_at) / 60 AS offset_minutes
FROM nearest
WHERE nearest_issued_at IS DISTINCT FROM due_at
