-- The non-empty address headers of the stored messages.
FROM (SELECT account, mailbox, uidvalidity, uid, unnest(['to', 'from', 'cc']) AS source_field,
             unnest([to_header, from_header, cc_header]) AS field
      FROM stored_messages)
WHERE field <> ''
