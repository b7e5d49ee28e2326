-- uses: two_price_rows
WITH models AS (
    SELECT tested.month, count(y) AS train_rows,
        sum(a * b) ** 2 < 0.999999 * sum(a * a) * sum(b * b) AS solvable,
        if(solvable, (sum(a * y) * sum(b * b) - sum(b * y) * sum(a * b)) / (sum(a * a) * sum(b * b) - sum(a * b) ** 2), NULL) AS u,
        (sum(b * y) - u * sum(a * b)) / sum(b * b) AS v
    FROM (SELECT DISTINCT month FROM two_price_rows WHERE split = 'test') tested
    LEFT JOIN two_price_rows earlier ON earlier.month < tested.month
    GROUP BY tested.month
)
SELECT month, train_rows, count(*) AS test_rows, u AS day_ahead_weight, v AS lagged_weight,
    avg(abs(y - u * a - v * b)) AS mae, avg((y - u * a - v * b) ** 2) AS mse
FROM two_price_rows JOIN models USING (month)
GROUP BY ALL
