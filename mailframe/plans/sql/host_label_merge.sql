SELECT merged.host_name, merged.category,
       CASE WHEN earlier.host_name IS NULL THEN 'inserted'
            WHEN earlier.category IS DISTINCT FROM merged.category THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM edited_hosts merged LEFT JOIN stored_hosts earlier ON earlier.host_name = merged.host_name
