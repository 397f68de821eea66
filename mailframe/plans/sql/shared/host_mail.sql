-- Each stored message once per distinct From host.
SELECT DISTINCT * EXCLUDE (source_field, email_address, name) FROM sender_rows
