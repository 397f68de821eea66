FROM mail_manifest WHERE internal_date >= TIMESTAMP '2015-04-01'
