SELECT m.account, m.mailbox, m.uidvalidity, m.uid, m.internal_date,
       CASE WHEN new_uidvalidity IS NULL THEN 'mailbox_absent'
            WHEN new_uidvalidity <> m.uidvalidity THEN 'renumbered'
            ELSE 'deleted' END AS reason
FROM stored_messages m
LEFT JOIN current_epochs e ON e.account = m.account AND e.folder = trim(m.mailbox, '"')
ANTI JOIN clean_manifest l ON l.account = m.account AND l.mailbox = trim(m.mailbox, '"')
                          AND l.uidvalidity = m.uidvalidity AND l.uid = m.uid
