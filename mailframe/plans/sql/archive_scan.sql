SELECT account, mailbox, uidvalidity, uid, date_trunc('second', internal_date) AS internal_date,
       octet_length(raw) AS num_bytes, sha256(raw) AS sha256
FROM winning_attempts
WHERE octet_length(raw) > 0
