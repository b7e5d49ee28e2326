-- uses: lagged_features
SELECT * FROM lagged_features WHERE COLUMNS(*) IS NOT NULL
