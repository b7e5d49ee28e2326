-- Standard scaling followed by min-max scaling equals min-max scaling alone.
-- uses: scaled_rows
SELECT unnest(if(scaling = 'minmax', ['minmax', 'both'], [scaling])) AS scaling, * EXCLUDE (scaling, position, row_count)
FROM scaled_rows
