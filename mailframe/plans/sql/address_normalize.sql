SELECT * EXCLUDE (lowered)
         REPLACE (lowered AS email_address, regexp_replace(lowered, '^[^@]*@', '') AS host_name)
FROM (SELECT *, translate(email_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          'abcdefghijklmnopqrstuvwxyz') AS lowered
      FROM stored_addresses)
