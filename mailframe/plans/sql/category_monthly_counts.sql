SELECT host_name, year, month, count(*) AS num_emails
FROM host_mail JOIN stored_hosts USING (host_name) LEFT JOIN date_readings USING (sent)
WHERE category = 'recruiter'
GROUP BY ALL
