-- uses: consolidate_day_ahead_prices
WITH cells AS (
    SELECT market_id, ts, value, upper(split_part(series, '_', 2)) AS zone,
        CASE split_part(series, '_', 1)
            WHEN 'lbmp' THEN 'LBMP ($/MWHr)'
            WHEN 'losses' THEN 'Marginal Cost Losses ($/MWHr)'
            ELSE 'Marginal Cost Congestion ($/MWHr)'
        END AS measure
    FROM consolidate_day_ahead_prices UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (market_id, ts))))
)
SELECT market_id, ts,
    lower(replace(replace('forecast_' || measure || '_' || zone, ' ', '_'), '($/MWHr)', '')) AS feature,
    measure, zone, value
FROM cells
