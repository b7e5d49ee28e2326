-- uses: lagged_features
SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY ts) - 1 AS position, ts,
    timezone('America/New_York', timezone('UTC', ts)) AS local_ts, label, realtime_lbmp__cty AS lagged_price
FROM lagged_features
QUALIFY position < 5
