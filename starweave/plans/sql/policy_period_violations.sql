-- policy_period_violations: reference statement of what the job returns (DuckDB, extract tables as views).
WITH r AS (SELECT src_file, src_line, SINISTRE, POLICE, COALESCE(CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_SURVENANCE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_SURVENANCE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_SURVENANCE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_SURVENANCE, '%d/%m/%Y') AS DATE)) END) AS occurred, COALESCE(CASE WHEN regexp_full_match(DATE_EFFET_POLICE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_EFFET_POLICE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_EFFET_POLICE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_EFFET_POLICE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_EFFET_POLICE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_EFFET_POLICE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_EFFET_POLICE, '%d/%m/%Y') AS DATE)) END) AS policy_start,
                  COALESCE(CASE WHEN regexp_full_match(DATE_FIN_POLICE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_FIN_POLICE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_FIN_POLICE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_FIN_POLICE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_FIN_POLICE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_FIN_POLICE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_FIN_POLICE, '%d/%m/%Y') AS DATE)) END) AS policy_end FROM claim_openings)
SELECT src_file, src_line, SINISTRE, POLICE, occurred, policy_start, policy_end,
       CAST(CASE WHEN occurred < policy_start THEN date_diff('day', occurred, policy_start)
                 ELSE date_diff('day', policy_end, occurred) END AS INTEGER) AS days_outside
FROM r WHERE occurred IS NOT NULL AND policy_start IS NOT NULL AND policy_end IS NOT NULL
  AND (occurred < policy_start OR occurred > policy_end)
