-- uses: outage_notice_load
SELECT * EXCLUDE (first_fetched_at) FROM outage_notice_load
