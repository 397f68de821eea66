WITH findings AS (
    SELECT account, 'message' AS kind FROM stored_messages
    UNION ALL
    SELECT account, 'no sender'
    FROM stored_messages ANTI JOIN sender_rows USING (account, mailbox, uidvalidity, uid)
    UNION ALL
    SELECT account, 'undated' FROM stored_messages ANTI JOIN date_readings USING (sent)
    UNION ALL
    SELECT account, 'address' FROM stored_addresses
    UNION ALL
    SELECT account, 'orphan'
    FROM stored_addresses ANTI JOIN stored_messages USING (account, mailbox, uidvalidity, uid)
    UNION ALL
    SELECT account, 'unregistered' FROM stored_addresses ANTI JOIN stored_hosts USING (host_name)
)
SELECT account,
       count(*) FILTER (kind = 'message') AS num_messages,
       count(*) FILTER (kind = 'no sender') AS num_without_sender,
       count(*) FILTER (kind = 'undated') AS num_undated,
       count(*) FILTER (kind = 'address') AS num_addresses,
       count(*) FILTER (kind = 'orphan') AS num_orphans,
       count(*) FILTER (kind = 'unregistered') AS num_unregistered
FROM findings
GROUP BY account
