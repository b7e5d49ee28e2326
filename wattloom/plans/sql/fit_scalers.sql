-- uses: supervised_cells
WITH train AS (
    SELECT feature, value FROM supervised_cells WHERE split = 'train'
    UNION ALL
    SELECT unnest(['label', $features]), NULL
), standard AS (
    SELECT feature, count(value) AS n,
        if(min(value) = max(value), min(value), avg(value)) AS shift,
        if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM train
    GROUP BY feature
), ranged AS (
    SELECT 'minmax' AS stage, feature, value FROM train
    UNION ALL
    SELECT 'after_standard', feature, (value - shift) / scale FROM train JOIN standard USING (feature)
)
SELECT 'standard' AS stage, * FROM standard
UNION ALL
SELECT stage, feature, count(value), min(value), if(min(value) = max(value), 1, max(value) - min(value))
FROM ranged
GROUP BY ALL
