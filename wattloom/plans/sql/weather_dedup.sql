-- uses: typed_weather
SELECT * FROM typed_weather QUALIFY row_number() OVER (PARTITION BY market_id, file_path, ts ORDER BY line_no) = 1
