-- uses: scaled_rows
SELECT market_id, ts, split, label, forecast_lbmp__cty, realtime_lbmp__cty, forecast_load_cty, realtime_load_cty
FROM scaled_rows
WHERE scaling = 'minmax'
