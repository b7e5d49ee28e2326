-- uses: numbered_rows
FROM numbered_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(['label', $features])))
