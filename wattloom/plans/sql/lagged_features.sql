-- uses: filled_cells
WITH lagged AS (
    SELECT market_id, ts, feature,
        if(starts_with(feature, 'realtime_'), lag(value, 288) OVER (PARTITION BY market_id, feature ORDER BY ts), value) AS value
    FROM filled_cells
), labels AS (
    SELECT market_id, ts,
        CASE year(timezone('America/New_York', timezone('UTC', ts)))
            WHEN 2016 THEN 'train' WHEN 2017 THEN 'train' WHEN 2018 THEN 'test'
        END AS split,
        value AS label
    FROM filled_cells
    WHERE feature = 'realtime_lbmp__cty' AND place > 288 AND value IS NOT NULL
)
SELECT *
FROM labels JOIN (PIVOT lagged ON feature IN ($features) USING max(value)) USING (market_id, ts)
WHERE split IS NOT NULL
