WITH incoming AS (
    SELECT account, mailbox, uidvalidity, uid, lower(email_address) AS address, internal_date
    FROM sender_rows JOIN stored_hosts USING (host_name)
    WHERE category = 'recruiter' AND trim(mailbox, '"') <> 'Sent' AND internal_date IS NOT NULL
), outgoing AS (
    FROM mentions WHERE source_field = 'to' AND trim(mailbox, '"') = 'Sent'
)
SELECT i.account, i.mailbox, i.uidvalidity, i.uid, address AS email_address,
       min(o.internal_date) AS replied_at,
       min(date_diff('microsecond', i.internal_date, o.internal_date)) // 1000000 AS delay_seconds
FROM incoming i
LEFT JOIN outgoing o ON o.account = i.account AND lower(o.email_address) = address
                    AND o.internal_date > i.internal_date
                    AND o.internal_date <= i.internal_date + INTERVAL 30 DAY
GROUP BY ALL
