WITH runs AS (
    SELECT run_id, list_reverse(label_scalers) AS stages
    FROM model_runs
    WHERE len(label_scalers) = len([s FOR s IN label_scalers IF isfinite(s.shift) AND isfinite(s.scale)])
), pairs AS (
    SELECT run_id, sample_no, first_ts, unnest(range(len(y_true)))::INT AS step, unnest(y_true) AS y, unnest(y_pred) AS p
    FROM (SELECT DISTINCT * FROM run_outputs)
), prices AS (
    -- The running value travels in the shift field, as a fold's state has the type of the list's elements.
    SELECT run_id, sample_no, step, first_ts + to_minutes(5 * step) AS ts,
        list_reduce([{shift: y, scale: 1.0}] || stages, lambda x, s: {shift: x.shift * s.scale + s.shift, scale: 1.0}).shift AS actual,
        list_reduce([{shift: p, scale: 1.0}] || stages, lambda x, s: {shift: x.shift * s.scale + s.shift, scale: 1.0}).shift AS predicted
    FROM pairs JOIN runs USING (run_id)
    WHERE isfinite(y) AND isfinite(p)
)
SELECT *, min(actual) OVER (PARTITION BY run_id) AS actual_min, max(actual) OVER (PARTITION BY run_id) AS actual_max
FROM prices
