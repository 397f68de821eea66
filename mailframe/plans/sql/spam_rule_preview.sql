WITH counts AS (
    SELECT host_name,
           count(DISTINCT id) FILTER (source_field = 'from' AND folder = 'Bulk Mail') AS num_junk,
           count(DISTINCT id) FILTER (source_field = 'from' AND folder <> 'Bulk Mail') AS num_other,
           count(DISTINCT id) FILTER (source_field IN ('to', 'cc') AND folder = 'Sent')
               AS num_written_to
    FROM (SELECT *, trim(mailbox, '"') AS folder, (account, mailbox, uidvalidity, uid) AS id
          FROM mentions)
    GROUP BY host_name
)
SELECT host_name, num_junk, num_other, num_junk / (num_junk + num_other) AS junk_share,
       num_written_to
FROM counts ANTI JOIN decided_hosts USING (host_name)
WHERE num_junk > 0
