-- uses: latest_items
SELECT * FROM latest_items QUALIFY place = max(place) OVER (PARTITION BY area_id, feed, ts)
