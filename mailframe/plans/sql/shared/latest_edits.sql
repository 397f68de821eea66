SELECT host_name, category
FROM host_label_edits
QUALIFY row_number() OVER (PARTITION BY host_name ORDER BY edited_at DESC, edit_id DESC) = 1
