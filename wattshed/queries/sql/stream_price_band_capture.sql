-- uses: first_price_bands
SELECT * EXCLUDE (captured_at) FROM first_price_bands
