FROM stored_hosts WHERE category <> '??'
