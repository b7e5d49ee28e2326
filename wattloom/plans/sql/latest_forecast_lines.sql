-- uses: winning_lines
SELECT market_id, ts, file_path, line_no, cty, lakevl, upland, total FROM winning_lines WHERE feed = 'load_forecasts'
