SELECT kind AS source_field,
       (SELECT count(*) FROM pending_fields p WHERE p.source_field = kind) AS num_fields,
       (SELECT count(*) FROM pending_matches p WHERE p.source_field = kind) AS num_addresses
FROM (VALUES ('to'), ('from'), ('cc')) kinds(kind)
