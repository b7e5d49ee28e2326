-- uses: lagged_features
SELECT market_id, ts, split, label, forecast_lbmp__cty, realtime_lbmp__cty, forecast_load_cty, realtime_load_cty
FROM lagged_features
