-- uses: hourly_cells
PIVOT (SELECT market_id, ts, series[6:] AS zone, value FROM hourly_cells WHERE starts_with(series, 'load_'))
ON zone IN (cty, lakevl, upland, total) USING max(value)
