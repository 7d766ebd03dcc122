SELECT DISTINCT area_id, ts, amount AS net FROM market_hours WHERE feed = 'net' AND amount IS NOT NULL
