-- Each downloaded message once per distinct lower-cased From host.
FROM parsed_headers
JOIN (SELECT DISTINCT account, mailbox, uidvalidity, uid, lower(host_name) AS host_name
      FROM downloaded_addresses
      WHERE source_field = 'from') USING (account, mailbox, uidvalidity, uid)
