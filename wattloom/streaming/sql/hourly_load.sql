-- uses: labelled_loads
SELECT market_id, zone, date_trunc('hour', ts) AS hour_start,
    count(*) AS readings, avg(load_mw) AS mean_load, min(load_mw) AS min_load, max(load_mw) AS max_load
FROM (
    FROM labelled_loads
    QUALIFY row_number() OVER (PARTITION BY market_id, zone, ts ORDER BY file_path DESC, line_no DESC) = 1
)
WHERE isfinite(load_mw)
GROUP BY ALL
