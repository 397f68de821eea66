-- Each key's successful download with the lowest id.
FROM clean_attempts
WHERE raw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account, mailbox, uidvalidity, uid ORDER BY fetch_id) = 1
