-- uses: actual_vs_predicted
SELECT run_id, ts::DATE::TIMESTAMP AS day_start,
    count(*) AS pairs, avg(abs(predicted - actual)) AS mae, avg((predicted - actual) ** 2) AS mse
FROM actual_vs_predicted
GROUP BY ALL
