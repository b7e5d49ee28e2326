-- Load lines timed by their own time zone label.
SELECT market_id, replace(replace(name, ' ', ''), '.', '') AS zone,
    time_stamp + CASE time_zone WHEN 'EDT' THEN INTERVAL 4 HOUR WHEN 'EST' THEN INTERVAL 5 HOUR END AS ts,
    file_path, line_no, load_mw
FROM realtime_loads
WHERE zone IN ('CTY', 'LAKEVL', 'UPLAND') AND ts IS NOT NULL
