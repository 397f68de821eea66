SELECT category, host_name, account, mailbox, uidvalidity, uid, name, email_address, subject, sent,
       body
FROM sender_rows JOIN stored_hosts USING (host_name)
WHERE category IS NULL
