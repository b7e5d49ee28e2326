-- Reports that have a time, with their readings as numbers and the number of reports at that time.
WITH parsed AS (
    SELECT market_id, file_path, time_stamp + INTERVAL 5 HOUR AS ts, line_no,
        try_cast(regexp_extract(
            COLUMNS('drybulbtemperature|relativehumidity|windspeed'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS '\0'
    FROM weather_reports
    WHERE time_stamp IS NOT NULL
)
SELECT market_id, file_path, ts, line_no,
    count(*) OVER (PARTITION BY market_id, file_path, ts) AS copies,
    if(isfinite(drybulbtemperature), drybulbtemperature, NULL) AS drybulbtemperature,
    if(isfinite(relativehumidity), relativehumidity, NULL) AS relativehumidity,
    if(isfinite(windspeed), windspeed, NULL) AS windspeed
FROM parsed
