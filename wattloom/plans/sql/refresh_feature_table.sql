-- uses: feature_table, accepted_lines
WITH first_delivery AS (
    SELECT market_id, time_bucket(INTERVAL 5 MINUTE, min(ts)) AS first_ts, max(ts) AS last_ts
    FROM accepted_lines
    WHERE feed = 'day_ahead_prices' AND file_path < '2018'
    GROUP BY ALL
)
SELECT market_id, ts, (ts BETWEEN first_ts AND last_ts) IS NOT TRUE AS added, * EXCLUDE (market_id, ts, first_ts, last_ts)
FROM feature_table LEFT JOIN first_delivery USING (market_id)
