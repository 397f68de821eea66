SELECT category, host_name, account, mailbox, uidvalidity, uid, name, email_address, subject, sent
FROM sender_rows JOIN stored_hosts USING (host_name)
