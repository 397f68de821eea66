WITH counts AS (
    SELECT host_name, date_trunc('month', internal_date)::DATE AS month_start, count(*) AS n
    FROM host_mail JOIN stored_hosts USING (host_name)
    WHERE category = 'recruiter' AND internal_date IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT host_name,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM counts
    GROUP BY host_name
)
SELECT *, num_emails - lag(num_emails) OVER series AS monthly_change,
       (sum(num_emails) OVER (series ROWS 2 PRECEDING))::BIGINT AS three_month_total
FROM (SELECT host_name, month_start, coalesce(n, 0) AS num_emails
      FROM months LEFT JOIN counts USING (host_name, month_start))
WINDOW series AS (PARTITION BY host_name ORDER BY month_start)
