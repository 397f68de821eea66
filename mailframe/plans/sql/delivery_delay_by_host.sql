WITH delays AS (
    SELECT DISTINCT account, mailbox, uidvalidity, uid, lower(host_name) AS host,
           date_diff('second', sent_ts, date_trunc('second', internal_date)) AS delay
    FROM sender_rows JOIN date_readings USING (sent)
    WHERE internal_date IS NOT NULL
)
SELECT host AS host_name, count(*) AS num_messages, count(*) FILTER (delay < 0) AS num_negative,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds
FROM delays
GROUP BY host
