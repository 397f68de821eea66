WITH old AS (
    FROM stored_messages WHERE internal_date < TIMESTAMP '2015-04-01'
), addresses AS (
    SELECT a.account, a.host_name, old.uid IS NOT NULL AS goes
    FROM stored_addresses a LEFT JOIN old
        ON (a.account, a.mailbox, a.uidvalidity, a.uid)
            = (old.account, old.mailbox, old.uidvalidity, old.uid)
), hosts AS (
    SELECT category IS NULL AND host_name IN (
        SELECT host_name FROM addresses GROUP BY host_name HAVING bool_and(goes)) AS goes
    FROM stored_hosts
), mail AS (
    SELECT 'stored_messages' AS table_name, account,
           coalesce(internal_date < TIMESTAMP '2015-04-01', false) AS goes
    FROM stored_messages
    UNION ALL SELECT 'stored_addresses', account, goes FROM addresses
)
SELECT table_name, account, count(*) FILTER (NOT goes) AS num_kept,
       count(*) FILTER (goes) AS num_deleted
FROM mail GROUP BY ALL
UNION ALL SELECT 'stored_hosts', NULL, count(*) FILTER (NOT goes), count(*) FILTER (goes) FROM hosts
