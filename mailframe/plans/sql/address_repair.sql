WITH matches AS (
    SELECT account, mailbox, uidvalidity, uid, source_field,
           unnest(regexp_extract_all(
               field,
               '(?:"([^"]{0,200})"[\s\v]*<|([^",<>;:]{0,200})<)?'
               || '([A-Za-z0-9_][A-Za-z0-9_.+''=%-]{0,200}'
               || '@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,20})',
               3)) AS email_address
    FROM stored_fields
), found AS (
    SELECT *, count(*) AS n FROM matches GROUP BY ALL
), kept AS (
    SELECT * EXCLUDE (name, host_name), count(*) AS n FROM stored_addresses GROUP BY ALL
)
SELECT account, mailbox, uidvalidity, uid, source_field, email_address,
       coalesce(kept.n, 0) AS stored_count, coalesce(found.n, 0) AS found_count
FROM kept FULL JOIN found USING (account, mailbox, uidvalidity, uid, source_field, email_address)
WHERE kept.n IS DISTINCT FROM found.n
