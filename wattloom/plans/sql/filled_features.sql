-- uses: filled_cells
SELECT market_id, ts, timezone('America/New_York', timezone('UTC', ts)) AS local_ts, * EXCLUDE (market_id, ts)
FROM (PIVOT filled_cells ON feature IN ($features) USING max(value) GROUP BY market_id, ts)
