-- The stored headers of each downloaded message.
WITH blocks AS (
    SELECT * EXCLUDE (raw),
           chr(10) || regexp_extract(decode(raw, 'ignore'),
                                     '^(?:From .*\n?)?((?:(?:[!-9;-~]*:|[ \t]).*\n?)*)', 1) AS block
    FROM winning_attempts
), found AS (
    SELECT *, [regexp_replace(
                   regexp_extract_all(block, '(?i)\n' || name || ':(.*(?:\n[ \t].*)*\n?)', 1)[1],
                   '^[\s\v]+|\r?\n$', '', 'g')
               FOR name IN ['to', 'from', 'subject', 'cc', 'date', 'received']] AS texts
    FROM blocks
)
SELECT * EXCLUDE (block, texts), coalesce(texts[1], '') AS to_header, texts[2] AS from_header,
       texts[3] AS subject, texts[4] AS cc_header, texts[5] AS sent, texts[6] AS received
FROM found
