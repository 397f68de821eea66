FROM maintained_hosts SEMI JOIN stored_hosts USING (host_name)
