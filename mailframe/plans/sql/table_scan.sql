WITH cells AS (
    SELECT 'stored_messages' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_messages)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_addresses', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_addresses)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_hosts', *
    FROM stored_hosts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name, count(cells.table_name) AS num_rows,
       count(cells.table_name) - count(cell) AS num_nulls,
       count(*) FILTER (cell = '') AS num_empty
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
WHERE c.table_name IN ('stored_messages', 'stored_addresses', 'stored_hosts')
GROUP BY ALL
