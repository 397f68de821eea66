SELECT *, CASE WHEN first_fetched_at IS NULL THEN 'missing'
               WHEN first_fetched_at <= internal_date + INTERVAL 24 HOUR THEN 'on_time'
               ELSE 'late' END AS fetch_state
FROM unstored_keys
LEFT JOIN (SELECT account, mailbox, uidvalidity, uid, min(fetched_at) AS first_fetched_at
           FROM clean_attempts
           WHERE raw IS NOT NULL
           GROUP BY ALL) USING (account, mailbox, uidvalidity, uid)
