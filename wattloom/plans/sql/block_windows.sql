-- uses: scaled_cells
WITH blocks AS (
    SELECT market_id, split, position // 8064 AS block, feature, min(ts) AS first_ts, list(value ORDER BY ts) AS x
    FROM scaled_cells
    WHERE scaling = 'standard' AND feature != 'label'
    GROUP BY ALL
), labels AS (
    SELECT market_id, split, position // 8064 - 1 AS block, ts AS label_ts, value AS label
    FROM scaled_cells
    WHERE scaling = 'standard' AND feature = 'label' AND position % 8064 = 0
)
SELECT market_id, split, block, feature, first_ts, label_ts, label, x
FROM blocks JOIN labels USING (market_id, split, block)
