WITH seen AS (
    SELECT lower(host_name) AS host_name,
           bool_or(source_field = 'from' AND mailbox = 'Bulk Mail') AS sent_junk
    FROM downloaded_addresses
    GROUP BY lower(host_name)
)
SELECT host_name,
       CASE WHEN sent_junk AND coalesce(category, '??') = '??' THEN 'spam' ELSE category END
           AS category
FROM stored_hosts FULL JOIN seen USING (host_name)
