SELECT account, mailbox, internal_date::DATE AS arrival_day,
       count(DISTINCT (uidvalidity, uid)) AS num_messages
FROM clean_manifest
GROUP BY ALL
