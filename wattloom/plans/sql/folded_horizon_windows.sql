-- uses: scaled_rows
WITH weeks AS (
    SELECT market_id, split, position // 2016 * 2016 AS start, row_count, min(ts) AS first_ts,
        list([forecast_lbmp__cty, realtime_lbmp__cty, forecast_load_cty, realtime_load_cty] ORDER BY ts) AS week,
        list(label ORDER BY ts)[:288] AS first_day
    FROM scaled_rows
    WHERE scaling = 'minmax'
    GROUP BY ALL
)
SELECT market_id, split, start, first_ts,
    lead(first_ts, 4) OVER series AS horizon_ts,
    [week, lead(week, 1) OVER series, lead(week, 2) OVER series, lead(week, 3) OVER series] AS x,
    lead(first_day, 4) OVER series AS y
FROM weeks
WINDOW series AS (PARTITION BY market_id, split ORDER BY start)
QUALIFY start < row_count - 8064 - 288
