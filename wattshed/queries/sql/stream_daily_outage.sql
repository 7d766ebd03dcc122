-- uses: daily_outage
FROM daily_outage
