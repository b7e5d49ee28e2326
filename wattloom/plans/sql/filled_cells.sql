-- One row per cell of the feature table: as given, and with gaps closed.
-- uses: feature_table
WITH points AS (
    SELECT *,
        row_number() OVER (PARTITION BY market_id, feature ORDER BY ts) AS place,
        if(given IS NULL, NULL, {place: place, value: given}) AS point
    FROM feature_table UNPIVOT INCLUDE NULLS (given FOR feature IN (COLUMNS(* EXCLUDE (market_id, ts))))
), framed AS (
    SELECT *,
        last_value(point IGNORE NULLS) OVER (PARTITION BY market_id, feature ORDER BY ts) AS a,
        last_value(point IGNORE NULLS) OVER (PARTITION BY market_id, feature ORDER BY ts DESC) AS b
    FROM points
)
SELECT market_id, ts, feature, place, given,
    coalesce(given, a.value + (b.value - a.value) * (place - a.place) / (b.place - a.place), a.value, b.value) AS value
FROM framed
