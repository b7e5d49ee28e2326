-- uses: accepted_lines, winning_lines
WITH issues AS (
    SELECT market_id, date_trunc('hour', ts) AS hour, cty, lakevl, upland,
        (time_stamp::DATE - try_strptime(regexp_extract(file_path, '^[^/]*/(\d{8})', 1), '%Y%m%d')::DATE)::INT AS lead_days
    FROM accepted_lines
    WHERE feed = 'load_forecasts'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY market_id, file_path, ts)
), actuals AS (
    SELECT market_id, zone, date_trunc('hour', ts) AS hour, avg(load_mw) AS actual
    FROM winning_lines
    WHERE load_mw IS NOT NULL
    GROUP BY ALL
)
SELECT market_id, zone, lead_days, count(*) AS pairs,
    avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae, avg((forecast - actual) ** 2) AS mse
FROM (FROM issues UNPIVOT (forecast FOR zone IN (cty AS 'CTY', lakevl AS 'LAKEVL', upland AS 'UPLAND')))
JOIN actuals USING (market_id, zone, hour)
WHERE lead_days IS NOT NULL
GROUP BY ALL
