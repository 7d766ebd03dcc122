-- uses: pinned_times
WITH issues(job, feed, issue_time, issue_offset, first_offset, last_offset) AS (
    SELECT 'pinned_forecast', feed, issue_time, 0, 0, 1 FROM pinned_times
    UNION ALL
    VALUES ('ensemble', 'ens', TIME '12:00', -3, -2, 2), ('ensemble', 'ensext', TIME '00:00', -3, -2, 2)
)
SELECT run_id, feed, area_id, strftime(today + issue_offset + issue_time, '%Y%m%d%H%M') AS issue_id,
    CASE WHEN job = 'ensemble' THEN strftime(today + issue_offset, '%Y-%m') END AS archive_month,
    today + first_offset AS first_day, today + last_offset AS last_day
FROM (SELECT *, CAST(started_utc + INTERVAL 3 HOUR AS DATE) AS today FROM load_runs) JOIN issues USING (job)
