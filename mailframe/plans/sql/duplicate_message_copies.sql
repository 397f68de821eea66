SELECT account, mailbox, uidvalidity, uid, count(*) OVER copies AS num_copies,
       row_number() OVER (copies ORDER BY internal_date NULLS LAST, mailbox, uidvalidity, uid) = 1
           AS is_first
FROM stored_messages
WINDOW copies AS (PARTITION BY account, from_header, to_header, cc_header, subject, sent, body)
QUALIFY num_copies > 1
