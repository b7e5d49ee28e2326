-- Lines with a time and a known zone, with missing values as null.
-- uses: timed_lines
SELECT feed, market_id, zone, ts, file_path, line_no, time_stamp,
    if(isfinite(lbmp), lbmp, NULL) AS lbmp,
    if(isfinite(losses), losses, NULL) AS losses,
    CASE
        WHEN feed = 'day_ahead_prices'
            THEN if(isfinite(congestion), congestion, 0) + if(isfinite(congestion_cut), congestion_cut, 0)
        WHEN isfinite(congestion) THEN congestion
    END AS congestion,
    if(isfinite(load_mw), load_mw, NULL) AS load_mw,
    if(isfinite(cty), cty, NULL) AS cty,
    if(isfinite(lakevl), lakevl, NULL) AS lakevl,
    if(isfinite(upland), upland, NULL) AS upland,
    if(isfinite(total), total, NULL) AS total
FROM timed_lines
WHERE ts IS NOT NULL AND (feed = 'load_forecasts' OR zone IN ('CTY', 'LAKEVL', 'UPLAND'))
