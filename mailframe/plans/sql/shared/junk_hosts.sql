SELECT DISTINCT host_name FROM sender_rows WHERE trim(mailbox, '"') = 'Bulk Mail'
