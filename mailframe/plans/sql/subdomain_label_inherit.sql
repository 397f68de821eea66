WITH suffixes AS (
    SELECT host_name,
           unnest([host_name[i + 1:] FOR i IN range(1, length(host_name)) IF host_name[i] = '.'])
               AS parent_host
    FROM stored_hosts ANTI JOIN decided_hosts USING (host_name)
)
SELECT s.host_name, parent_host, category AS suggested_category
FROM suffixes s JOIN decided_hosts d ON d.host_name = parent_host
WHERE contains(parent_host, '.')
QUALIFY row_number() OVER (PARTITION BY s.host_name ORDER BY length(parent_host) DESC) = 1
