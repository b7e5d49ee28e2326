-- uses: timed_lines
SELECT market_id, file_path, line_no, zone, time_stamp, ts, status FROM timed_lines WHERE feed = 'realtime_prices'
