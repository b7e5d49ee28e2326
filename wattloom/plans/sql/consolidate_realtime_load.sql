-- uses: winning_lines
SELECT market_id, ts,
    max(load_mw) FILTER (zone = 'CTY') AS load_cty,
    max(load_mw) FILTER (zone = 'LAKEVL') AS load_lakevl,
    max(load_mw) FILTER (zone = 'UPLAND') AS load_upland
FROM winning_lines
WHERE feed = 'realtime_loads'
GROUP BY ALL
