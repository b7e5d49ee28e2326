-- uses: hourly_cells, realtime_cells, clean_weather
WITH cells AS (
    SELECT market_id, ts, 'forecast_' || series AS series, value FROM hourly_cells
    UNION ALL
    SELECT market_id, ts, 'realtime_' || series, by_time FROM realtime_cells
    UNION ALL
    FROM clean_weather UNPIVOT (value FOR series IN (COLUMNS(* EXCLUDE (market_id, ts))))
), named AS (
    SELECT market_id, ts, value,
        regexp_replace(replace(series, 'lbmp', 'lbmp_'), 'losses|congestion', 'marginal_cost_\0_') AS feature
    FROM cells SEMI JOIN (FROM hourly_cells WHERE series = 'lbmp_cty') USING (market_id, ts)
    WHERE year(ts) BETWEEN 2016 AND 2018
)
PIVOT named ON feature IN ($features) USING max(value)
