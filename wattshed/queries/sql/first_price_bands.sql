-- uses: vendor_records
WITH candidates AS (
    SELECT *, if(hour(fetched_at) < 12, 1, 2) AS lead_day FROM vendor_records
    WHERE feed = 'price_band' AND hour(fetched_at) BETWEEN 8 AND 14
)
SELECT area_id, lead_day, ts, num['Bottom'] AS min_price, num['Average'] AS avg_price, num['Top'] AS max_price,
    fetched_at AS captured_at, response_id
FROM candidates
WHERE CAST(ts AS DATE) = CAST(fetched_at AS DATE) + lead_day
QUALIFY rank() OVER (PARTITION BY area_id, lead_day, CAST(ts AS DATE) ORDER BY fetched_at, response_id) = 1
    AND place = max(place) OVER (PARTITION BY response_id, ts)
