-- uses: first_price_bands
SELECT * EXCLUDE (response_id) FROM first_price_bands
