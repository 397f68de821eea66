-- The address rows that an extraction adds. In the pattern, \s is any Unicode white space.
WITH matches AS (
    SELECT * EXCLUDE (field), unnest(regexp_extract_all(
        field,
        replace('["'']{0,2}([a-zA-Z0-9][a-zA-Z0-9@., ]*)?["'']{0,2}\s+<?([a-zA-Z0-9_.+-]+@([a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+))>?(,\s\r\n)*',
                '\s', '[\s\v\x{85}\p{Z}]'),
        ['name', 'address', 'host'])) AS found
    FROM pending_fields
)
SELECT * EXCLUDE (found), found.address AS email_address, nullif(found.name, '') AS name,
       found.host AS host_name
FROM matches
