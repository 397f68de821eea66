SELECT account, mailbox AS folder, max(uidvalidity) AS new_uidvalidity
FROM clean_manifest
GROUP BY ALL
