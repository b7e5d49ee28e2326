-- uses: consolidate_realtime_prices
WITH occupied AS (
    SELECT market_id, time_bucket(INTERVAL 5 MINUTE, ts) AS step, min(ts) AS earliest, count(*) AS row_count
    FROM consolidate_realtime_prices
    GROUP BY ALL
), grid AS (
    SELECT market_id, unnest(generate_series(min(step), max(step), INTERVAL 5 MINUTE)) AS step
    FROM occupied
    GROUP BY market_id
), steps AS (
    SELECT *, count(*) FILTER (earliest = step) OVER (PARTITION BY market_id ORDER BY step) AS run
    FROM grid LEFT JOIN occupied USING (market_id, step)
)
SELECT market_id, min(step) AS first_step, max(step) AS last_step, count(*) AS steps,
    coalesce(sum(row_count), 0)::BIGINT AS off_grid_rows
FROM steps
WHERE earliest IS DISTINCT FROM step
GROUP BY market_id, run
