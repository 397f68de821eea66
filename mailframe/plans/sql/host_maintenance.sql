FROM maintained_hosts
