WITH counts AS (
    SELECT account, lower(email_address) AS address,
           count(DISTINCT (mailbox, uidvalidity, uid)) AS num_messages
    FROM sender_rows LEFT JOIN mail_accounts USING (account)
    WHERE lower(email_address) IS DISTINCT FROM lower(username)
    GROUP BY ALL
)
SELECT account,
       (row_number() OVER (PARTITION BY account ORDER BY num_messages DESC, address))::INT
           AS sender_rank,
       address AS email_address, num_messages
FROM counts
QUALIFY sender_rank <= 10
