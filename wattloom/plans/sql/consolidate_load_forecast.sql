-- uses: latest_forecast_lines
SELECT * EXCLUDE (file_path, line_no) FROM latest_forecast_lines
