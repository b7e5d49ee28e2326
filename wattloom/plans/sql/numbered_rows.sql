-- Supervised rows with their place in their market and split, and its size.
-- uses: lagged_features
SELECT *, row_number() OVER (series ORDER BY ts) - 1 AS position, count(*) OVER series AS row_count
FROM lagged_features
WINDOW series AS (PARTITION BY market_id, split)
