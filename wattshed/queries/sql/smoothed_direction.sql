-- uses: known_net
WITH series AS (
    SELECT area_id, count(*) AS n_values, max(ts) AS last_ts, CAST(unnest(range(10, 100, 10)) AS INTEGER) AS alpha_pct,
        list({'level': net, 'squares': 0.0::DOUBLE} ORDER BY ts) AS readings
    FROM known_net
    GROUP BY area_id
    HAVING count(*) >= 2
), smoothed AS (
    SELECT *,
        list_reduce(readings, lambda so_far, reading: {
            'level': so_far.level + alpha_pct / 100 * (reading.level - so_far.level),
            'squares': so_far.squares + (reading.level - so_far.level) ** 2
        }) AS ending
    FROM series
), tied AS (
    SELECT area_id, n_values, last_ts, alpha_pct, sqrt(ending.squares / (n_values - 1)) AS rmse,
        ending.level AS next_forecast
    FROM smoothed
    QUALIFY rmse <= (1 + 1e-9) * min(rmse) OVER (PARTITION BY area_id)
)
FROM tied QUALIFY alpha_pct = min(alpha_pct) OVER (PARTITION BY area_id)
