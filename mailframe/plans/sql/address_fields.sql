FROM stored_fields
