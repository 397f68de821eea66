FROM latest_edits UNION ALL FROM stored_hosts ANTI JOIN latest_edits USING (host_name)
