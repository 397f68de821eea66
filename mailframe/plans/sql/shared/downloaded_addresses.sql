-- The matches of the wide pattern in the downloaded mail.
WITH fields AS (
    SELECT account, mailbox, uidvalidity, uid, unnest(['to', 'from', 'cc']) AS source_field,
           unnest([to_header, from_header, cc_header]) AS field
    FROM parsed_headers
), matches AS (
    SELECT * EXCLUDE (field),
           unnest(regexp_extract_all(
               field,
               '(?:"([^"]{0,200})"[\s\v]*<|([^",<>;:]{0,200})<)?'
               || '([A-Za-z0-9_][A-Za-z0-9_.+''=%-]{0,200}'
               || '@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,20})',
               ['quoted', 'unquoted', 'address'])) AS found
    FROM fields
)
SELECT * EXCLUDE (found), found.address AS email_address,
       nullif(regexp_replace(concat(found.quoted, found.unquoted), '^[\s\v]+|[\s\v]+$', '', 'g'),
              '') AS name,
       split_part(found.address, '@', 2) AS host_name
FROM matches
