SELECT CASE grouping(category, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
                                            WHEN 3 THEN 'category' ELSE 'total' END AS grain,
       category, year, month,
       count(DISTINCT (account, mailbox, uidvalidity, uid)) AS num_messages,
       count(DISTINCT host_name) AS num_hosts
FROM sender_rows JOIN stored_hosts USING (host_name) LEFT JOIN date_readings USING (sent)
GROUP BY ROLLUP (category, year, month)
HAVING count(*) > 0
