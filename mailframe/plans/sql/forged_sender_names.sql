WITH lowered AS (
    SELECT account, mailbox, uidvalidity, uid, translate(COLUMNS(['name', 'email_address', 'host_name']),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM stored_addresses SEMI JOIN stored_messages USING (account, mailbox, uidvalidity, uid)
    WHERE source_field = 'from'
), shown AS (
    SELECT *, regexp_extract(name, '[a-z0-9_.+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+') AS shown_address,
        split_part(shown_address, '@', 2) AS shown_host
    FROM lowered
)
SELECT DISTINCT account, mailbox, uidvalidity, uid, email_address, shown_address,
    category AS shown_category, trim(mailbox, '"') = 'Bulk Mail' AS is_junk
FROM shown LEFT JOIN stored_hosts ON stored_hosts.host_name = shown_host
WHERE shown_address != '' AND shown_host != shown.host_name
    AND NOT ends_with(shown_host, '.' || shown.host_name)
    AND NOT ends_with(shown.host_name, '.' || shown_host)
