WITH texts AS (
    SELECT account, mailbox, uidvalidity, uid,
           regexp_extract_all(concat(subject, ' ', body), '[A-Za-z0-9]+') AS tokens,
           len(tokens) AS d, avg(len(tokens)) OVER () AS mean_d, count(*) OVER () AS total
    FROM stored_messages
), hits AS (
    SELECT *, count(*) AS f
    FROM (SELECT * EXCLUDE (tokens), lower(unnest(tokens)) AS term FROM texts)
    WHERE term IN ('remote', 'contract', 'salary')
    GROUP BY ALL
)
SELECT account, mailbox, uidvalidity, uid, count(*)::INT AS num_terms,
       sum(ln(1 + (total - n + 0.5) / (n + 0.5))
           * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d / mean_d))) AS score
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS n FROM hits)
GROUP BY ALL
