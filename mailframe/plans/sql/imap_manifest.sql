FROM reachable_keys
