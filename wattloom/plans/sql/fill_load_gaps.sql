-- uses: realtime_cells
SELECT market_id, upper(series[6:]) AS zone, ts, value AS load_mw, by_time, by_position, forward, backward
FROM realtime_cells
WHERE starts_with(series, 'load_')
