SELECT host_name FROM stored_addresses EXCEPT SELECT host_name FROM stored_hosts
