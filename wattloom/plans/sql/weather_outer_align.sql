-- uses: weather_cells
PIVOT (
    SELECT market_id, ts, count(*) OVER (PARTITION BY market_id, ts) // 3 AS stations, feature, value
    FROM weather_cells
    WHERE feature IS NOT NULL
) ON feature IN (
    drybulbtemperature_a, drybulbtemperature_b, drybulbtemperature_c,
    relativehumidity_a, relativehumidity_b, relativehumidity_c,
    windspeed_a, windspeed_b, windspeed_c
) USING max(value)
