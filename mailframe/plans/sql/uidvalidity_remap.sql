SELECT m.account, m.mailbox, m.uidvalidity, m.uid, new_uidvalidity,
       count(DISTINCT l.uid) AS num_candidates,
       CASE WHEN count(DISTINCT l.uid) = 1 THEN min(l.uid) END AS new_uid
FROM stored_messages m
JOIN current_epochs e ON e.account = m.account AND e.folder = trim(m.mailbox, '"')
LEFT JOIN clean_manifest l ON l.account = e.account AND l.mailbox = e.folder
                          AND l.uidvalidity = new_uidvalidity AND l.internal_date = m.internal_date
WHERE m.uidvalidity < new_uidvalidity
GROUP BY ALL
