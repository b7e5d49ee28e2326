-- The filled weather grid twice: from on-grid readings only, and from all readings.
-- uses: weather_cells
WITH steps AS (
    SELECT market_id, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(ts)), max(ts), INTERVAL 5 MINUTE)) AS ts
    FROM weather_cells
    WHERE feature IS NOT NULL
    GROUP BY market_id
), points AS (
    SELECT market_id, feature, ts, unnest(if(is_on_grid, [false, true], [true])) AS all_readings, {ts: ts, value: value} AS point
    FROM weather_cells
    WHERE value IS NOT NULL AND longest_run <= 15
    UNION ALL
    SELECT market_id, feature, ts, unnest([false, true]), NULL
    FROM steps JOIN (SELECT DISTINCT market_id, feature FROM weather_cells) USING (market_id)
), framed AS (
    SELECT *, lag(point IGNORE NULLS) OVER series AS a, lead(point IGNORE NULLS) OVER series AS b
    FROM points
    WINDOW series AS (PARTITION BY all_readings, market_id, feature ORDER BY ts, point IS NULL)
), filled AS (
    SELECT all_readings, market_id, ts, feature,
        coalesce(a.value + (b.value - a.value) * epoch(ts - a.ts) / epoch(b.ts - a.ts), a.value, b.value) AS value
    FROM framed
    WHERE point IS NULL
)
PIVOT filled ON feature IN (
    drybulbtemperature_a, drybulbtemperature_b, drybulbtemperature_c,
    relativehumidity_a, relativehumidity_b, relativehumidity_c,
    windspeed_a, windspeed_b, windspeed_c
) USING max(value)
