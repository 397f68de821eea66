WITH ranked AS (
    SELECT host_name, count(*) OVER mail AS num_messages,
           count(DISTINCT account) OVER mail AS num_accounts,
           internal_date AS last_arrival, subject AS last_subject
    FROM host_mail ANTI JOIN decided_hosts USING (host_name)
    WINDOW mail AS (PARTITION BY host_name)
    QUALIFY row_number() OVER (mail ORDER BY internal_date DESC NULLS LAST,
                                             account, mailbox, uidvalidity, uid) = 1
)
SELECT (row_number() OVER (ORDER BY num_messages DESC, host_name))::INT AS queue_position, *
FROM ranked
QUALIFY queue_position <= 100
