-- The host table once every host of the stored addresses is in it.
FROM (SELECT host_name FROM stored_hosts UNION SELECT host_name FROM stored_addresses)
LEFT JOIN stored_hosts USING (host_name)
