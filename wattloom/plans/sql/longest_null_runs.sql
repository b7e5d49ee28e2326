-- uses: realtime_cells
WITH runs AS (
    SELECT market_id, series, count(*) AS length, min(ts) AS run_start, max(ts) AS run_end
    FROM realtime_cells
    WHERE value IS NULL
    GROUP BY market_id, series, last_value_ts
)
SELECT market_id, series,
    coalesce(sum(length), 0)::BIGINT AS nulls,
    count(length) AS runs,
    coalesce(max(length), 0) AS longest_run,
    first(run_start ORDER BY length DESC, run_start) AS run_start,
    first(run_end ORDER BY length DESC, run_start) AS run_end
FROM (SELECT DISTINCT market_id, series FROM realtime_cells) LEFT JOIN runs USING (market_id, series)
GROUP BY market_id, series
