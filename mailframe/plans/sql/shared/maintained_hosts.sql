SELECT host_name,
       CASE WHEN coalesce(category, '??') = '??' AND host_name IN (FROM junk_hosts) THEN 'spam'
            ELSE category END AS category
FROM registered_hosts
