-- uses: winning_site_values
FROM (FROM winning_site_values WHERE table_name <> 'code')
PIVOT (
    max(reading)
    FOR site_no IN (1 AS site_1, 2 AS site_2, 3 AS site_3, 4 AS site_4, 5 AS site_5, 6 AS site_6, 7 AS site_7)
)
