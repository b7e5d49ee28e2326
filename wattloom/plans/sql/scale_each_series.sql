-- uses: winning_lines
WITH loads AS (
    SELECT market_id, zone, ts,
        CASE year(timezone('America/New_York', timezone('UTC', ts)))
            WHEN 2016 THEN 'train' WHEN 2017 THEN 'train' WHEN 2018 THEN 'test'
        END AS split,
        load_mw
    FROM winning_lines
    WHERE feed = 'realtime_loads' AND split IS NOT NULL
), fitted AS (
    SELECT market_id, zone, avg(load_mw) AS mean, stddev_pop(load_mw) AS deviation, min(load_mw) AS low, max(load_mw) AS high
    FROM loads
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT loads.*,
    (load_mw - mean) / if(low = high, 1, deviation) AS standard,
    (load_mw - low) / if(low = high, 1, high - low) AS minmax
FROM loads LEFT JOIN fitted USING (market_id, zone)
