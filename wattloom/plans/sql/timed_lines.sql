-- Every line of the four market feeds with its zone, clock status and UTC time.
WITH lines AS (
    SELECT 'day_ahead_prices' AS feed, * FROM day_ahead_prices
    UNION ALL BY NAME SELECT 'realtime_prices' AS feed, * FROM realtime_prices
    UNION ALL BY NAME SELECT 'realtime_loads' AS feed, * FROM realtime_loads
    UNION ALL BY NAME SELECT 'load_forecasts' AS feed, * FROM load_forecasts
), readings AS (
    SELECT *,
        replace(replace(name, ' ', ''), '.', '') AS zone,
        timezone('America/New_York', timezone('UTC', time_stamp + INTERVAL 4 HOUR)) = time_stamp AS in_summer,
        timezone('America/New_York', timezone('UTC', time_stamp + INTERVAL 5 HOUR)) = time_stamp AS in_winter
    FROM lines
), stepped AS (
    SELECT *,
        coalesce(time_stamp <= lag(time_stamp) OVER (
            PARTITION BY feed, market_id, file_path, zone, time_stamp::DATE, in_summer AND in_winter ORDER BY line_no
        ), false)::INT AS back
    FROM readings
), judged AS (
    SELECT *,
        CASE
            WHEN time_stamp IS NULL THEN 'no_time'
            WHEN in_summer != in_winter THEN 'plain'
            WHEN NOT in_summer THEN 'nonexistent'
            WHEN sum(back) OVER night != 1 THEN 'unresolved'
            WHEN sum(back) OVER (night ORDER BY line_no) = 0 THEN 'daylight'
            ELSE 'standard'
        END AS status
    FROM stepped
    WINDOW night AS (PARTITION BY feed, market_id, file_path, zone, time_stamp::DATE, in_summer AND in_winter)
)
SELECT * EXCLUDE (in_summer, in_winter, back),
    CASE
        WHEN status = 'daylight' OR (status = 'plain' AND in_summer) THEN time_stamp + INTERVAL 4 HOUR
        WHEN status IN ('standard', 'plain') THEN time_stamp + INTERVAL 5 HOUR
    END AS ts
FROM judged
