SELECT account, mailbox, coalesce(listed.n, 0) AS num_matching, coalesce(wanted.n, 0) AS num_new
FROM folder_list
LEFT JOIN (SELECT account, mailbox, uidvalidity, count(*) AS n FROM listed_keys GROUP BY ALL) listed
    USING (account, mailbox, uidvalidity)
LEFT JOIN (SELECT account, mailbox, uidvalidity, count(*) AS n FROM unstored_keys GROUP BY ALL)
    wanted USING (account, mailbox, uidvalidity)
WHERE selectable
