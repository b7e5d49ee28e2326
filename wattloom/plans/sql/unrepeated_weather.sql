-- uses: typed_weather
SELECT * EXCLUDE (copies) FROM typed_weather WHERE copies = 1
