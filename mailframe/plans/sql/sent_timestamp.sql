SELECT account, mailbox, uidvalidity, uid, sent, sent_ts
FROM stored_messages LEFT JOIN date_readings USING (sent)
