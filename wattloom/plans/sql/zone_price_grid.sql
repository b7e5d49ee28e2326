-- uses: winning_lines, realtime_cells
WITH hours AS (
    SELECT market_id, zone, ts, lbmp FROM winning_lines WHERE feed = 'day_ahead_prices'
), ticks AS (
    SELECT market_id, zone, ts, if(by_time IS NULL, NULL, {ts: ts, value: by_time}) AS point
    FROM (SELECT *, 'lbmp_' || lower(zone) AS series FROM winning_lines WHERE feed = 'realtime_prices')
    JOIN realtime_cells USING (market_id, series, ts)
), steps AS (
    SELECT market_id, zone,
        unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(ts)), max(ts), INTERVAL 5 MINUTE)) AS ts
    FROM hours
    GROUP BY market_id, zone
), framed AS (
    SELECT market_id, zone, ts,
        last_value(lbmp IGNORE NULLS) OVER (PARTITION BY market_id, zone ORDER BY ts) AS day_ahead,
        last_value(point IGNORE NULLS) OVER (PARTITION BY market_id, zone ORDER BY ts) AS a,
        lead(point IGNORE NULLS) OVER (PARTITION BY market_id, zone ORDER BY ts) AS b
    FROM steps LEFT JOIN hours USING (market_id, zone, ts) LEFT JOIN ticks USING (market_id, zone, ts)
)
SELECT market_id, zone, ts, day_ahead,
    coalesce(a.value + (b.value - a.value) * epoch(ts - a.ts) / epoch(b.ts - a.ts), a.value, b.value) AS realtime
FROM framed
