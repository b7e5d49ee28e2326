-- uses: filled_cells
SELECT market_id, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum
FROM filled_cells
GROUP BY ALL
