-- uses: complete_points
WITH readings AS (
    SELECT area_id, ts, CAST(level AS INTEGER) AS grid_price,
        first(supply ORDER BY price DESC, supply DESC) FILTER (price <= level) AS supply,
        first(demand ORDER BY price, demand DESC) FILTER (price >= level) AS demand
    FROM (SELECT *, unnest(generate_series(0, 3000, 250)) AS level FROM complete_points)
    GROUP BY ALL
)
SELECT *, supply - demand AS excess_supply FROM readings
