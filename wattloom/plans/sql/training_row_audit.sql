-- uses: filled_cells, null_counts, lagged_features, complete_supervised_rows
WITH markets AS (
    SELECT market_id FROM day_ahead_prices UNION SELECT market_id FROM realtime_prices
    UNION SELECT market_id FROM load_forecasts UNION SELECT market_id FROM realtime_loads
    UNION SELECT market_id FROM weather_reports
), steps AS (
    FROM filled_cells WHERE feature = 'realtime_lbmp__cty'
), counted AS (
    SELECT market_id,
        (SELECT count(*) FROM steps WHERE market_id = m.market_id) AS grid_rows,
        (SELECT count(*) FROM steps WHERE market_id = m.market_id AND place <= 288) AS warmup_rows,
        (SELECT count(*) FROM steps WHERE market_id = m.market_id AND place > 288 AND value IS NULL) AS unlabelled_rows,
        (SELECT count(*) FROM lagged_features WHERE market_id = m.market_id AND split = 'train') AS train_rows,
        (SELECT count(*) FROM lagged_features WHERE market_id = m.market_id AND split = 'test') AS test_rows,
        (SELECT count(*) FROM complete_supervised_rows WHERE market_id = m.market_id) AS complete_rows,
        (
            SELECT coalesce(list(name ORDER BY name), []) FROM unnest([$features]) AS names(name)
            WHERE name NOT IN (SELECT feature FROM null_counts WHERE market_id = m.market_id AND nulls_after_fill = 0)
        ) AS null_features
    FROM markets m
)
SELECT *,
    CASE
        WHEN grid_rows = 0 THEN 'no_grid' WHEN grid_rows <= 288 THEN 'too_short' WHEN unlabelled_rows > 0 THEN 'no_label'
        WHEN len(null_features) > 0 THEN 'incomplete' ELSE 'complete'
    END AS status
FROM counted
