-- uses: unit_day_losses
SELECT area_id, failure_day, round_even(sum(lost_mw), 0) AS failure_mw FROM unit_day_losses GROUP BY ALL
