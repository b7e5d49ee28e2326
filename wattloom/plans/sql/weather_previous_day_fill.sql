-- uses: weather_cells
SELECT gap.market_id, gap.file_path, gap.measure, gap.ts, max(good.ts) AS source_ts, arg_max(good.value, good.ts) AS value
FROM weather_cells gap
LEFT JOIN (FROM weather_cells WHERE value IS NOT NULL) good
    ON good.market_id = gap.market_id AND good.file_path = gap.file_path AND good.measure = gap.measure
    AND good.ts::TIME = gap.ts::TIME AND good.ts < gap.ts
WHERE gap.value IS NULL AND gap.run_length > 15
GROUP BY ALL
