SELECT category, account, mailbox, uidvalidity, uid, name, email_address, subject, sent,
       year, month, body
FROM mentions JOIN stored_hosts USING (host_name) LEFT JOIN date_readings USING (sent)
WHERE category = 'recruiter'
