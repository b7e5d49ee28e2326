-- uses: weather_grids
SELECT * EXCLUDE (all_readings) FROM weather_grids WHERE NOT all_readings
