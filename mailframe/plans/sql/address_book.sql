WITH contacts AS (
    SELECT account, lower(email_address) AS address, nullif(name, '') AS shown_name, source_field,
           internal_date, (mailbox, uidvalidity, uid) AS id,
           count(nullif(name, '')) OVER (PARTITION BY account, lower(email_address), name) AS uses
    FROM mentions
)
SELECT account, address AS email_address, first(shown_name ORDER BY uses DESC, shown_name) AS name,
       count(DISTINCT id) FILTER (source_field = 'from') AS num_from,
       count(DISTINCT id) FILTER (source_field IN ('to', 'cc')) AS num_to,
       min(internal_date) AS first_seen, max(internal_date) AS last_seen
FROM contacts
GROUP BY account, address
