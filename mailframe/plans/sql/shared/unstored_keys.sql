FROM listed_keys ANTI JOIN clean_stored_keys USING (account, mailbox, uidvalidity, uid)
