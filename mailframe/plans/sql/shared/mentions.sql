-- The address rows whose message is stored, with that message.
FROM stored_addresses JOIN stored_messages USING (account, mailbox, uidvalidity, uid)
