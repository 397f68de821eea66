SELECT account, mailbox, uidvalidity, uid, to_header, from_header, subject, cc_header, sent,
       received
FROM parsed_headers
