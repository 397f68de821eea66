FROM pending_matches
