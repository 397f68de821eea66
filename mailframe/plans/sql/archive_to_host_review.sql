-- Holds as long as the attempts for one key agree on which side of the start date it arrived.
WITH recent_senders AS (
    SELECT lower(host_name) AS host_name, mailbox
    FROM downloaded_addresses JOIN winning_attempts USING (account, mailbox, uidvalidity, uid)
    WHERE source_field = 'from' AND internal_date >= TIMESTAMP '2015-04-01'
)
SELECT host_name, category, count(*) AS num_emails
FROM recent_senders LEFT JOIN stored_hosts USING (host_name)
WHERE category IS NULL
GROUP BY host_name, category
HAVING NOT bool_or(mailbox = 'Bulk Mail')
