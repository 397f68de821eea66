SELECT host_name, fetch_id, account, fetched_at
FROM downloaded_senders
WHERE host_name NOT IN (SELECT lower(host_name) FROM stored_hosts)
QUALIFY row_number() OVER (PARTITION BY host_name ORDER BY fetch_id) = 1
