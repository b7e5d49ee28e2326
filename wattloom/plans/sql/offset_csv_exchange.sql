-- uses: winning_lines
SELECT market_id, ts,
    row_number() OVER (PARTITION BY market_id ORDER BY ts) - 1 AS position,
    time_stamp::VARCHAR || '-0' || date_diff('hour', time_stamp, ts) || ':00' AS time_text,
    cty, lakevl, upland, total
FROM winning_lines
WHERE feed = 'load_forecasts'
