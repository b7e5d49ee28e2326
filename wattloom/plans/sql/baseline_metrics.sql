-- uses: lagged_features
SELECT market_id, baseline, count(*) AS pairs,
    avg(abs(predicted - label)) AS mae,
    avg((predicted - label) ** 2) AS mse,
    if(min(label) = max(label), NULL, 1 - mse / var_pop(label)) AS r2
FROM lagged_features UNPIVOT (predicted FOR baseline IN (forecast_lbmp__cty AS day_ahead, realtime_lbmp__cty AS previous_day))
WHERE split = 'test'
GROUP BY market_id, baseline
