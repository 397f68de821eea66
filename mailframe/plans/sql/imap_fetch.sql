SELECT account, mailbox, uidvalidity, uid, octet_length(raw) AS num_bytes, sha256(raw) AS sha256
FROM winning_attempts
SEMI JOIN reachable_keys USING (account, mailbox, uidvalidity, uid)
ANTI JOIN clean_stored_keys USING (account, mailbox, uidvalidity, uid)
