-- Day-ahead prices and load forecasts, carried forward on their own grids.
-- uses: consolidate_day_ahead_prices, consolidate_load_forecast
WITH cells AS (
    FROM consolidate_day_ahead_prices UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (market_id, ts))))
    UNION ALL
    SELECT market_id, ts, 'load_' || zone, value
    FROM consolidate_load_forecast UNPIVOT INCLUDE NULLS (value FOR zone IN (cty, lakevl, upland, total))
), steps AS (
    SELECT market_id, series,
        unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(ts)), max(ts), INTERVAL 5 MINUTE)) AS ts
    FROM cells
    GROUP BY market_id, series
)
SELECT market_id, ts, series, last_value(value IGNORE NULLS) OVER (PARTITION BY market_id, series ORDER BY ts) AS value
FROM steps LEFT JOIN cells USING (market_id, series, ts)
