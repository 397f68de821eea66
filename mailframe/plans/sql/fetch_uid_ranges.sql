SELECT account, mailbox, uidvalidity,
       min(uid) AS first_uid, max(uid) AS last_uid, count(*) AS num_uids
FROM (SELECT *, uid - row_number() OVER (PARTITION BY account, mailbox, uidvalidity
                                         ORDER BY uid) AS run
      FROM unstored_keys)
GROUP BY account, mailbox, uidvalidity, run
