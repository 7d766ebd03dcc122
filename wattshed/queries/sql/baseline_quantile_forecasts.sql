-- uses: baseline_from_every_hour
SELECT * EXCLUDE (is_validation) FROM baseline_from_every_hour WHERE is_validation
