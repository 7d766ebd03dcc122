-- uses: price_spread, known_net
WITH hours AS (
    SELECT *, max(ts) FILTER (net IS NOT NULL) OVER (PARTITION BY area_id) AS last_labelled
    FROM price_spread LEFT JOIN known_net USING (area_id, ts)
)
SELECT area_id,
    CASE
        WHEN last_labelled IS NULL OR ts > last_labelled THEN 'future'
        WHEN ts > last_labelled - INTERVAL 72 HOUR THEN 'validation'
        ELSE 'train'
    END AS split,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows, count(*) - count(net) AS n_unlabelled
FROM hours
GROUP BY ALL
