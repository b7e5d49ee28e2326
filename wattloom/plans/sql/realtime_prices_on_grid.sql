-- uses: consolidate_realtime_prices
WITH steps AS (
    SELECT market_id, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(ts)), max(ts), INTERVAL 5 MINUTE)) AS ts
    FROM consolidate_realtime_prices
    GROUP BY market_id
)
SELECT * FROM steps LEFT JOIN consolidate_realtime_prices USING (market_id, ts)
