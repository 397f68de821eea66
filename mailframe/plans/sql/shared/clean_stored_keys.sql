SELECT DISTINCT account, trim(mailbox, '"') AS mailbox, uidvalidity, uid FROM stored_messages
