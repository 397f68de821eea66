SELECT DISTINCT host_name FROM stored_addresses
