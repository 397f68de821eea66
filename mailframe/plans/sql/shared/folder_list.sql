-- One row per folder named in a well-formed LIST reply.
SELECT account, trim(reply.name, '"') AS mailbox,
       NOT bool_or(list_contains(string_split(lower(reply.flags), ' '), '\noselect')) AS selectable,
       max(uidvalidity) AS uidvalidity
FROM (SELECT *, regexp_extract(list_reply, '(?s)^\(([^()]*)\) (?:"."|NIL) (.+)$',
                               ['flags', 'name']) AS reply
      FROM mailbox_listings)
WHERE reply.name <> ''
GROUP BY ALL
