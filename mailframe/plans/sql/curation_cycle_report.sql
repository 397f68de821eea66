WITH curated AS (
    FROM latest_edits UNION ALL FROM maintained_hosts ANTI JOIN latest_edits USING (host_name)
)
SELECT category, count(DISTINCT host_name) AS num_hosts,
       count(DISTINCT host_name) FILTER (uid IS NOT NULL) AS num_sending_hosts,
       count(DISTINCT (account, mailbox, uidvalidity, uid)) FILTER (uid IS NOT NULL) AS num_messages
FROM curated LEFT JOIN host_mail USING (host_name)
GROUP BY category
