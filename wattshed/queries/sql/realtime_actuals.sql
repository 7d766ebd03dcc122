-- uses: current_items
SELECT area_id, ts, g.num['total'] AS total, g.num['naturalGas'] AS natural_gas, g.num['wind'] AS wind,
    g.num['river'] AS river, g.num['sun'] AS sun, c.num['consumption'] AS consumption,
    total - consumption AS surplus
FROM (FROM current_items WHERE feed = 'realtime_generation') g
FULL JOIN (FROM current_items WHERE feed = 'realtime_consumption') c USING (area_id, ts)
