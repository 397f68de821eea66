FROM stored_hosts SEMI JOIN junk_hosts USING (host_name)
