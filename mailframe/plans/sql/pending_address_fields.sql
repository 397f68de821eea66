FROM pending_fields
