SELECT DISTINCT * FROM curve_points WHERE price IS NOT NULL AND supply IS NOT NULL AND demand IS NOT NULL
