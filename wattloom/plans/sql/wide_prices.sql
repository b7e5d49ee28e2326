-- uses: winning_lines
SELECT feed, market_id, ts,
    max(lbmp) FILTER (zone = 'CTY') AS lbmp_cty,
    max(lbmp) FILTER (zone = 'LAKEVL') AS lbmp_lakevl,
    max(lbmp) FILTER (zone = 'UPLAND') AS lbmp_upland,
    max(losses) FILTER (zone = 'CTY') AS losses_cty,
    max(losses) FILTER (zone = 'LAKEVL') AS losses_lakevl,
    max(losses) FILTER (zone = 'UPLAND') AS losses_upland,
    max(congestion) FILTER (zone = 'CTY') AS congestion_cty,
    max(congestion) FILTER (zone = 'LAKEVL') AS congestion_lakevl,
    max(congestion) FILTER (zone = 'UPLAND') AS congestion_upland
FROM winning_lines
GROUP BY ALL
