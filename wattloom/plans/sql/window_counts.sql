-- uses: lagged_features
SELECT market_id, split, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
    row_count // 2016 AS weeks,
    row_count // 8064 AS blocks,
    (row_count - 1) // 8064 AS labelled_blocks,
    greatest(row_count - 8064 - 288, 0) AS window_starts
FROM lagged_features
GROUP BY market_id, split
