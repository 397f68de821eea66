SELECT there.*, back.sender IS NOT NULL AS is_mutual
FROM mail_links there
LEFT JOIN mail_links back ON back.sender = there.recipient AND back.recipient = there.sender
