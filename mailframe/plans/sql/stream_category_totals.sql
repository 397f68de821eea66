SELECT category, count(DISTINCT host_name) AS num_hosts, count(uid) AS num_emails
FROM edited_hosts LEFT JOIN (FROM stored_addresses WHERE source_field = 'from') USING (host_name)
GROUP BY category
