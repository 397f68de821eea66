WITH logged AS (
    SELECT account, date_trunc('month', internal_date)::DATE AS month_start, count(*) AS n
    FROM raw_messages
    GROUP BY ALL
), kept AS (
    SELECT account, date_trunc('month', internal_date)::DATE AS month_start, count(*) AS n,
           sum(octet_length(raw))::BIGINT AS size
    FROM winning_attempts
    GROUP BY ALL
)
SELECT account, month_start, logged.n AS num_input_rows, coalesce(kept.n, 0) AS num_messages,
       coalesce(size, 0) AS num_bytes
FROM logged LEFT JOIN kept USING (account, month_start)
