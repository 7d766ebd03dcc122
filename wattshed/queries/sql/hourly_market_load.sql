-- uses: database_publish, outage_notice_load
FROM database_publish
UNION ALL
SELECT 'market_messages', area_id, CAST(first_fetched_at AS DATE), count(*), sum(operator_power)
FROM outage_notice_load
GROUP BY ALL
