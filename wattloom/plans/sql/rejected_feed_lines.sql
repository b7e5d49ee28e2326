-- uses: timed_lines, winning_lines
SELECT feed, market_id, l.file_path, l.line_no, l.name, l.time_stamp,
    CASE WHEN l.ts IS NULL THEN status WHEN w.line_no IS NULL THEN 'unknown_zone' ELSE 'superseded' END AS reason,
    w.file_path AS winner_file_path,
    w.line_no AS winner_line_no
FROM timed_lines l LEFT JOIN winning_lines w USING (feed, market_id, zone, ts)
WHERE feed != 'load_forecasts' AND (w.line_no IS NULL OR l.line_no != w.line_no OR l.file_path != w.file_path)
