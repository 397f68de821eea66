-- Who wrote to whom, and in how many messages.
SELECT lower(s.email_address) AS sender, lower(r.email_address) AS recipient,
       count(DISTINCT (account, mailbox, uidvalidity, uid)) AS num_messages
FROM stored_addresses s JOIN stored_addresses r USING (account, mailbox, uidvalidity, uid)
WHERE s.source_field = 'from' AND r.source_field IN ('to', 'cc') AND sender <> recipient
GROUP BY ALL
