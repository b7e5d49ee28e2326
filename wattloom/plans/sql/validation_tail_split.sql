-- uses: numbered_rows
SELECT market_id, ts, position, if(position < 4 * row_count // 5, 'fit', 'validation') AS role, label
FROM numbered_rows
WHERE split = 'train'
