-- One row per cell of the two consolidated real-time tables, with its four fills.
-- uses: consolidate_realtime_prices, consolidate_realtime_load
WITH cells AS (
    FROM consolidate_realtime_prices UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (market_id, ts))))
    UNION ALL
    FROM consolidate_realtime_load UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS(* EXCLUDE (market_id, ts))))
), points AS (
    SELECT *,
        row_number() OVER (PARTITION BY market_id, series ORDER BY ts) AS place,
        if(value IS NULL, NULL, {ts: ts, place: place, value: value}) AS point
    FROM cells
), framed AS (
    SELECT *,
        last_value(point IGNORE NULLS) OVER (PARTITION BY market_id, series ORDER BY ts) AS a,
        last_value(point IGNORE NULLS) OVER (PARTITION BY market_id, series ORDER BY ts DESC) AS b
    FROM points
)
SELECT market_id, series, ts, value,
    coalesce(value, a.value + (b.value - a.value) * epoch(ts - a.ts) / epoch(b.ts - a.ts), a.value) AS by_time,
    coalesce(value, a.value + (b.value - a.value) * (place - a.place) / (b.place - a.place), a.value) AS by_position,
    a.value AS forward,
    b.value AS backward,
    a.ts AS last_value_ts
FROM framed
