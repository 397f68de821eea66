-- Each key listed as arriving from the start date on.
SELECT account, mailbox, uidvalidity, uid, min(internal_date) AS internal_date
FROM clean_manifest
WHERE internal_date >= TIMESTAMP '2015-04-01'
GROUP BY ALL
