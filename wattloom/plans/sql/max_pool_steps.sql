-- uses: numbered_rows
SELECT market_id, split, position // 12 AS pool, min(ts) AS first_ts, max(COLUMNS([$features]))
FROM numbered_rows
GROUP BY ALL
HAVING count(*) = 12
