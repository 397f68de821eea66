FROM stored_fields
ANTI JOIN stored_addresses USING (account, mailbox, uidvalidity, uid, source_field)
