-- uses: actual_vs_predicted
SELECT network, scaling, step, count(DISTINCT run_id) AS runs, count(*) AS pairs,
    avg(predicted - actual) AS bias, avg(abs(predicted - actual)) AS mae, avg((predicted - actual) ** 2) AS mse
FROM actual_vs_predicted JOIN model_runs USING (run_id)
GROUP BY ALL
