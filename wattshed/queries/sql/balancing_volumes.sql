-- uses: latest_items
SELECT area_id, ts, txt['hour'] AS hour, num['yal0'] AS yal0, num['yal1'] AS yal1, num['yal2'] AS yal2,
    num['yal_delivered'] AS yal_delivered, num['net'] AS net, yal0 + yal1 + yal2 AS yal_total
FROM latest_items
WHERE feed = 'balancing'
