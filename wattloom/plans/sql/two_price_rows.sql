-- uses: lagged_features
SELECT market_id, split, strftime(timezone('America/New_York', timezone('UTC', ts)), '%Y-%m') AS month,
    label AS y, forecast_lbmp__cty AS a, realtime_lbmp__cty AS b
FROM lagged_features
WHERE a IS NOT NULL
