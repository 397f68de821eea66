SELECT relay, count(DISTINCT id) AS num_messages,
       count(DISTINCT id) FILTER (trim(mailbox, '"') = 'Bulk Mail') AS num_junk,
       count(DISTINCT lower(host_name)) AS num_sender_hosts
FROM (SELECT account, mailbox, uidvalidity, uid, (account, mailbox, uidvalidity, uid) AS id,
             nullif(lower(regexp_extract(received, '(?i)^from[\s\v]+([^\s\v]+)', 1)), '') AS relay
      FROM stored_messages)
LEFT JOIN sender_rows USING (account, mailbox, uidvalidity, uid)
GROUP BY relay
