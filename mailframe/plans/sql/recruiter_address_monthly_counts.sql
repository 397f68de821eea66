SELECT email_address, year, month,
       count(DISTINCT (account, mailbox, uidvalidity, uid)) AS num_emails
FROM sender_rows JOIN stored_hosts USING (host_name) LEFT JOIN date_readings USING (sent)
WHERE category = 'recruiter'
GROUP BY ALL
