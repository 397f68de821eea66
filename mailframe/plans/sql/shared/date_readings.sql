-- The UTC time, year and month of every readable Date header, stored or downloaded.
WITH split AS (
    SELECT sent, regexp_extract(
        lower(regexp_replace(sent, '[\s\v]+', ' ', 'g')),
        '^ ?(?:[a-z]{3} ?, ?)?(\d\d?) ([a-z]{3}) (\d{4}|\d\d) (\d\d?):([0-5]\d)(?::([0-5]\d))?'
        || ' ?([+-]\d\d[0-5]\d|[a-z]+)? ?(?:\((.*)\))? ?$',
        ['d', 'mon', 'y', 'h', 'mi', 's', 'zone', 'note']) AS p
    FROM (SELECT sent FROM stored_messages UNION SELECT sent FROM parsed_headers)
), clocks AS (
    SELECT sent,
           try_strptime(
               concat_ws(' ', CASE WHEN length(p.y) = 4 THEN '' WHEN p.y < '50' THEN '20'
                                   ELSE '19' END || p.y,
                         p.mon, p.d, p.h, p.mi, coalesce(nullif(p.s, ''), '00')),
               '%Y %b %d %H %M %S') AS clock,
           CASE WHEN p.zone[1] IN ('+', '-')
                THEN (p.zone[1] || '1')::INT * (p.zone[2:3]::INT * 60 + p.zone[4:5]::INT)
                WHEN p.zone = 'edt' THEN -240
                WHEN p.zone IN ('est', 'cdt') THEN -300
                WHEN p.zone IN ('cst', 'mdt') THEN -360
                WHEN p.zone IN ('mst', 'pdt') THEN -420
                WHEN p.zone = 'pst' THEN -480
                ELSE 0 END AS minutes_east
    FROM split
    WHERE try_cast(p.h AS INT) < 24
      AND list_reduce([if(mark = '(', 1, -1) FOR mark IN regexp_extract_all(p.note, '[()]')],
                      lambda depth, step: if(depth < 0, depth, depth + step), 0) = 0
)
SELECT sent, clock - to_minutes(minutes_east) AS sent_ts,
       strftime(sent_ts, '%Y') AS year, strftime(sent_ts, '%m') AS month
FROM clocks
WHERE abs(minutes_east) <= 18 * 60 AND year(sent_ts) BETWEEN 1 AND 9999
