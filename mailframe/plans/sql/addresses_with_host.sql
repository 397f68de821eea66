SELECT * REPLACE (regexp_replace(email_address, '^[^@]*@', '') AS host_name) FROM stored_addresses
