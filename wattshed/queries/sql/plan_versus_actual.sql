-- uses: current_items
WITH paired AS (
    SELECT area_id, ts, p.num AS planned, a.num AS actual,
        unnest(['total', 'naturalGas', 'wind', 'river', 'sun']) AS fuel
    FROM current_items p JOIN current_items a USING (area_id, ts)
    WHERE p.feed = 'generation_plan' AND a.feed = 'realtime_generation'
)
SELECT area_id, CAST(ts AS DATE) AS day, fuel, count(*) AS n_hours, sum(planned[fuel]) AS planned_mwh,
    sum(actual[fuel]) AS actual_mwh, sum(abs(planned[fuel] - actual[fuel])) AS abs_deviation_mwh
FROM paired
WHERE planned[fuel] IS NOT NULL AND actual[fuel] IS NOT NULL
GROUP BY ALL
