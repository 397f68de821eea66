SELECT host_name, category, count(*) AS num_emails
FROM sender_rows JOIN stored_hosts USING (host_name)
WHERE category IS NULL
GROUP BY ALL
