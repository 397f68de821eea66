FROM registered_hosts
