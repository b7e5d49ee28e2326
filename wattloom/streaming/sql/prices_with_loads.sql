-- uses: winning_lines
SELECT market_id, zone, ts, p.lbmp, l.load_mw, l.line_no IS NOT NULL AS matched
FROM (FROM winning_lines WHERE feed = 'realtime_prices') p
LEFT JOIN (FROM winning_lines WHERE feed = 'realtime_loads') l USING (market_id, zone, ts)
