-- uses: winning_lines
SELECT market_id, ts, versions, file_path, cty, lakevl, upland, total FROM winning_lines WHERE feed = 'load_forecasts'
