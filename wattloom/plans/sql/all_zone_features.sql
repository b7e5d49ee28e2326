-- uses: timed_lines, hourly_cells
WITH winners AS (
    FROM timed_lines WHERE ts IS NOT NULL AND zone != ''
    QUALIFY row_number() OVER (PARTITION BY feed, market_id, zone, ts ORDER BY file_path DESC, line_no DESC) = 1
), cells AS (
    SELECT feed, market_id, zone, ts, measure, if(isfinite(value), value, NULL) AS value
    FROM (
        SELECT feed, market_id, zone, ts, lbmp, losses, load_mw AS load,
            if(feed = 'day_ahead_prices' AND line_no IS NOT NULL,
                if(isfinite(congestion), congestion, 0) + if(isfinite(congestion_cut), congestion_cut, 0),
                congestion) AS congestion
        FROM (SELECT DISTINCT feed, market_id, ts FROM winners)
        JOIN (SELECT DISTINCT feed, market_id, zone FROM winners) USING (feed, market_id)
        LEFT JOIN winners USING (feed, market_id, zone, ts)
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (lbmp, losses, congestion, load))
), grid AS (
    FROM (SELECT DISTINCT market_id, zone FROM winners) JOIN (
        SELECT market_id, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(ts)), max(ts), INTERVAL 5 MINUTE)) AS ts
        FROM winners WHERE feed = 'day_ahead_prices' GROUP BY market_id
    ) USING (market_id)
), framed AS (
    SELECT *,
        last_value(if(value IS NULL, NULL, {ts: ts, value: value}) IGNORE NULLS) OVER (series ORDER BY ts) AS a,
        last_value(if(value IS NULL, NULL, {ts: ts, value: value}) IGNORE NULLS) OVER (series ORDER BY ts DESC) AS b
    FROM cells WHERE feed != 'day_ahead_prices'
    WINDOW series AS (PARTITION BY feed, market_id, zone, measure)
), named AS (
    SELECT market_id, zone, ts, 'forecast_' || measure AS feature,
        last_value(value IGNORE NULLS) OVER (PARTITION BY market_id, zone, measure ORDER BY ts) AS value
    FROM (SELECT *, unnest(['lbmp', 'losses', 'congestion']) AS measure FROM grid)
    LEFT JOIN (FROM cells WHERE feed = 'day_ahead_prices') USING (market_id, zone, ts, measure)
    UNION ALL
    SELECT market_id, zone, ts, 'realtime_' || measure,
        coalesce(value, a.value + (b.value - a.value) * epoch(ts - a.ts) / epoch(b.ts - a.ts), a.value)
    FROM framed
    UNION ALL
    SELECT market_id, upper(series[6:]), ts, 'forecast_load', value
    FROM hourly_cells WHERE series IN ('load_cty', 'load_lakevl', 'load_upland')
)
PIVOT (FROM named SEMI JOIN grid USING (market_id, zone, ts) WHERE year(ts) BETWEEN 2016 AND 2018)
ON feature IN (
    'forecast_lbmp', 'forecast_losses', 'forecast_congestion', 'realtime_lbmp', 'realtime_losses',
    'realtime_congestion', 'forecast_load', 'realtime_load'
)
USING max(value)
