FROM unstored_keys
