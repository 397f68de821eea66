-- The listed keys in the current epoch of a configured account's selectable folders.
FROM listed_keys
SEMI JOIN mail_accounts USING (account)
SEMI JOIN (FROM folder_list WHERE selectable) USING (account, mailbox, uidvalidity)
