-- uses: winning_lines
SELECT r.market_id, r.zone, r.ts, r.lbmp AS realtime, d.ts AS day_ahead_ts, d.lbmp AS day_ahead, r.lbmp - d.lbmp AS spread
FROM (FROM winning_lines WHERE feed = 'realtime_prices') r
ASOF LEFT JOIN (FROM winning_lines WHERE feed = 'day_ahead_prices' AND lbmp IS NOT NULL) d
    ON r.market_id = d.market_id AND r.zone = d.zone AND r.ts >= d.ts
