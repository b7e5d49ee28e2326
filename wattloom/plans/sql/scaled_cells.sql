-- uses: supervised_cells, fit_scalers
SELECT stage AS scaling, market_id, ts, split, position, row_count, feature, (value - shift) / scale AS value
FROM supervised_cells JOIN fit_scalers USING (feature)
WHERE stage IN ('standard', 'minmax')
