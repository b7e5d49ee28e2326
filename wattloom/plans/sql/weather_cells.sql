-- One row per reading, with the length of the run of missing readings around it and the series' longest.
-- uses: unrepeated_weather
WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY market_id, file_path, measure ORDER BY line_no) AS run
    FROM unrepeated_weather
    UNPIVOT INCLUDE NULLS (value FOR measure IN (drybulbtemperature, relativehumidity, windspeed))
), runs AS (
    SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY market_id, file_path, measure, run) AS run_length
    FROM cells
)
SELECT *,
    max(run_length) OVER (PARTITION BY market_id, file_path, measure) AS longest_run,
    ts = time_bucket(INTERVAL 5 MINUTE, ts) AS is_on_grid,
    if(file_path IN ('ZoneA.csv', 'ZoneB.csv', 'ZoneC.csv'), measure || '_' || lower(file_path[5]), NULL) AS feature
FROM runs
