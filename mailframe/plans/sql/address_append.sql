FROM stored_addresses UNION ALL FROM pending_matches
