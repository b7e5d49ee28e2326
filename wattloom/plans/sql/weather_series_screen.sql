-- uses: weather_cells
SELECT market_id, file_path, measure,
    count(*) AS lines,
    count(*) - count(value) AS nulls,
    max(longest_run) AS longest_run,
    max(longest_run) > 15 AS dropped,
    count(value) FILTER (is_on_grid) AS on_grid
FROM weather_cells
GROUP BY ALL
