-- uses: filled_cells
SELECT market_id, feature,
    count(*) AS row_count,
    count(*) - count(given) AS nulls,
    count(*) - count(value) AS nulls_after_fill,
    count(*) > count(given) AS has_nulls
FROM filled_cells
GROUP BY ALL
