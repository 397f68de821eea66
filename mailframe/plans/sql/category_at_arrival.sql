SELECT account, mailbox, uidvalidity, uid, m.host_name, edit_id, category
FROM host_mail m
LEFT JOIN host_label_edits e ON e.host_name = m.host_name AND e.edited_at <= m.internal_date
QUALIFY row_number() OVER (PARTITION BY account, mailbox, uidvalidity, uid, m.host_name
                           ORDER BY edited_at DESC, edit_id DESC) = 1
