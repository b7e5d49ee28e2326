SELECT market_id,
    count(*) AS lines,
    count(*) FILTER (NOT has_full) AS missing_full,
    count(*) FILTER (NOT has_cut) AS missing_cut,
    count(*) FILTER (NOT has_full AND NOT has_cut) AS both_missing,
    count(*) FILTER (has_full AND has_cut) AS both_set,
    missing_full + missing_cut = lines AS totals_ok,
    bool_and(has_full != has_cut) AS lines_ok
FROM (
    SELECT market_id, isfinite(congestion) IS TRUE AS has_full, isfinite(congestion_cut) IS TRUE AS has_cut
    FROM day_ahead_prices
)
GROUP BY market_id
