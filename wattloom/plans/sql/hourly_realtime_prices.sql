-- uses: winning_lines
SELECT market_id, zone, date_trunc('hour', ts) AS hour_start,
    count(*) AS ticks, count(lbmp) AS priced,
    avg(lbmp) AS mean_lbmp, min(lbmp) AS min_lbmp, max(lbmp) AS max_lbmp,
    avg(losses) AS mean_losses, avg(congestion) AS mean_congestion
FROM winning_lines
WHERE feed = 'realtime_prices'
GROUP BY ALL
