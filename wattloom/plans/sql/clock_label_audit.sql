-- uses: timed_lines
WITH labelled AS (
    SELECT market_id, ts, status,
        if(regexp_full_match(time_zone, ' *[Ee][SsDd][Tt] *'), upper(trim(time_zone)), NULL) AS label,
        if(ts = time_stamp + INTERVAL 4 HOUR, 'EDT', 'EST') AS inferred
    FROM timed_lines
    WHERE feed = 'realtime_loads'
)
SELECT market_id,
    count(*) AS lines,
    count(ts) FILTER (label = inferred) AS agreeing,
    count(ts) FILTER (label != inferred) AS disagreeing,
    count(ts) FILTER (label IS NULL) AS unlabelled,
    count(*) - count(ts) AS untimed,
    count(label) FILTER (status = 'unresolved') AS recoverable
FROM labelled
GROUP BY ALL
