SELECT account, mailbox, uidvalidity, uid, sent, subject,
       name AS to_name, email_address AS to_email, host_name AS to_email_host
FROM stored_messages
LEFT JOIN (FROM stored_addresses WHERE source_field = 'to')
    USING (account, mailbox, uidvalidity, uid)
