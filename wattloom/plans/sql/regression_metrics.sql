-- uses: actual_vs_predicted
SELECT run_id, sweep_id, network, scaling, count(*) AS pairs,
    avg(abs(predicted - actual)) AS mae,
    avg((predicted - actual) ** 2) AS mse,
    if(min(actual) = max(actual), NULL, 1 - mse / var_pop(actual)) AS r2,
    row_number() OVER (PARTITION BY sweep_id ORDER BY mse, run_id) = 1 AS best_in_sweep
FROM actual_vs_predicted JOIN model_runs USING (run_id)
GROUP BY run_id, sweep_id, network, scaling
