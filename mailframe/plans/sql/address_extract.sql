FROM downloaded_addresses
