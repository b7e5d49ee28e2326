-- The last accepted line of each feed, market, zone and instant.
-- uses: accepted_lines
SELECT *, count(*) OVER rivals AS versions
FROM accepted_lines
WINDOW rivals AS (PARTITION BY feed, market_id, zone, ts)
QUALIFY row_number() OVER (rivals ORDER BY file_path DESC, line_no DESC) = 1
