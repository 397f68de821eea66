SELECT account, mailbox, uidvalidity, uid, count(DISTINCT fetch_id) AS num_attempts,
       max(fetched_at) AS last_attempt, 'no download attempt returned the message' AS error
FROM clean_attempts
GROUP BY account, mailbox, uidvalidity, uid
HAVING bool_and(raw IS NULL)
