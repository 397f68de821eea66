WITH ranked AS (
    SELECT account, mailbox, uidvalidity, uid, count(*) OVER spellings - 1 AS num_dropped,
           row_number() OVER (spellings ORDER BY length(mailbox), mailbox) AS place
    FROM stored_messages
    WINDOW spellings AS (PARTITION BY account, trim(mailbox, '"'), uidvalidity, uid)
), kept_addresses AS (
    SELECT account, trim(mailbox, '"') AS mailbox, uidvalidity, uid, source_field
    FROM stored_addresses
    ANTI JOIN (FROM ranked WHERE place > 1) USING (account, mailbox, uidvalidity, uid)
), kept_messages AS (
    SELECT * REPLACE (trim(ranked.mailbox, '"') AS mailbox), ranked.mailbox AS old_mailbox
    FROM ranked
    WHERE place = 1
)
SELECT account, mailbox, uidvalidity, uid, old_mailbox, num_dropped,
       count(source_field) AS num_addresses
FROM kept_messages LEFT JOIN kept_addresses USING (account, mailbox, uidvalidity, uid)
GROUP BY ALL
