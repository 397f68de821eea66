WITH effective AS (
    FROM host_label_edits
    QUALIFY row_number() OVER (PARTITION BY host_name, edited_at ORDER BY edit_id DESC) = 1
), changes AS (
    FROM effective
    WINDOW history AS (PARTITION BY host_name ORDER BY edited_at)
    QUALIFY row_number() OVER history = 1 OR category IS DISTINCT FROM lag(category) OVER history
)
SELECT host_name, category, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY host_name ORDER BY edited_at) AS valid_to
FROM changes
