-- uses: two_price_rows
WITH models AS (
    SELECT market_id,
        (sum(a * y) * sum(b * b) - sum(b * y) * sum(a * b)) / (sum(a * a) * sum(b * b) - sum(a * b) ** 2) AS u,
        (sum(b * y) - u * sum(a * b)) / sum(b * b) AS v
    FROM two_price_rows
    WHERE split = 'train'
    GROUP BY market_id
    HAVING sum(a * b) ** 2 < 0.999999 * sum(a * a) * sum(b * b)
)
SELECT market_id,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    u AS day_ahead_weight,
    v AS lagged_weight,
    avg((y - u * a - v * b) ** 2) FILTER (split = 'train') AS train_mse,
    avg((y - u * a - v * b) ** 2) FILTER (split = 'test') AS test_mse
FROM two_price_rows LEFT JOIN models USING (market_id)
GROUP BY ALL
