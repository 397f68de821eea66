SELECT * REPLACE (trim(mailbox, '"') AS mailbox) FROM raw_messages
