-- uses: latest_items
SELECT area_id, ts, txt['time'] AS time, num['total'] AS total, num['naturalGas'] AS natural_gas,
    num['wind'] AS wind, num['river'] AS river, num['sun'] AS sun
FROM latest_items
WHERE feed = 'generation_plan'
