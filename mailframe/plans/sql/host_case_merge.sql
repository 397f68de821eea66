SELECT lowered AS host_name,
       first(category ORDER BY label IS NULL, (label IS NOT NULL AND spelling = lowered) DESC,
                               category NULLS LAST) AS category,
       count(*) AS num_spellings, count(DISTINCT label) > 1 AS has_conflict
FROM (SELECT host_name AS spelling, category, nullif(category, '??') AS label,
             translate(host_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                       'abcdefghijklmnopqrstuvwxyz') AS lowered
      FROM stored_hosts)
GROUP BY lowered
