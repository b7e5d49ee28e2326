-- uses: labelled_loads
WITH neighbours AS (
    SELECT market_id, zone, ts AS last_seen, lead(ts) OVER (PARTITION BY market_id, zone ORDER BY ts) AS next_seen
    FROM labelled_loads
    WHERE isfinite(load_mw)
)
SELECT *, len(range(time_bucket(INTERVAL 5 MINUTE, last_seen), next_seen, INTERVAL 5 MINUTE)) - 1 AS missed_steps
FROM neighbours
WHERE next_seen - last_seen > INTERVAL 5 MINUTE
