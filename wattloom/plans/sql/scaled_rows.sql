-- uses: scaled_cells
PIVOT scaled_cells ON feature IN ('label', $features) USING max(value)
