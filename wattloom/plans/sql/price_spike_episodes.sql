-- uses: realtime_price_spread
WITH ticks AS (
    SELECT *,
        min(if(spread > 50, NULL, ts)) OVER (PARTITION BY market_id, zone ORDER BY ts DESC) AS ended_ts,
        sum(spread * spread) OVER (PARTITION BY market_id, zone) AS all_error
    FROM realtime_price_spread
    WHERE spread IS NOT NULL
)
SELECT market_id, zone, min(ts) AS first_ts, max(ts) AS last_ts, ended_ts, count(*) AS ticks,
    first(ts ORDER BY spread DESC, ts) AS peak_ts, first(realtime ORDER BY spread DESC, ts) AS peak_price,
    max(spread) AS peak_spread, avg(spread) AS mean_spread, sum(spread * spread) / max(all_error) AS error_share
FROM ticks
WHERE spread > 50
GROUP BY market_id, zone, ended_ts
