-- uses: accepted_lines, winning_lines
WITH latest AS (
    SELECT *, ends_with(file_path, '_v2.csv') AS corrects
    FROM accepted_lines
    WHERE feed = 'realtime_prices'
    QUALIFY row_number() OVER (PARTITION BY market_id, zone, ts, corrects ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT market_id, zone, ts,
    CASE
        WHEN base.line_no IS NULL THEN 'insert'
        WHEN base.file_path > fix.file_path THEN 'stale'
        WHEN base.lbmp IS NOT DISTINCT FROM fix.lbmp
            AND base.losses IS NOT DISTINCT FROM fix.losses
            AND base.congestion IS NOT DISTINCT FROM fix.congestion THEN 'same'
        ELSE 'update'
    END AS action,
    base.lbmp AS old_lbmp, merged.lbmp, merged.losses, merged.congestion
FROM (FROM latest WHERE corrects) fix
LEFT JOIN (FROM latest WHERE NOT corrects) base USING (feed, market_id, zone, ts)
JOIN winning_lines merged USING (feed, market_id, zone, ts)
