FROM mentions WHERE source_field = 'from'
