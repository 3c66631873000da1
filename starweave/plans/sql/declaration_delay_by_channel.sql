-- declaration_delay_by_channel: reference statement of what the job returns (DuckDB, extract tables as views).
WITH r AS (SELECT (CASE WHEN CANAL IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CANAL END) AS CANAL, date_diff('day', COALESCE(CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_SURVENANCE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_SURVENANCE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_SURVENANCE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_SURVENANCE, '%d/%m/%Y') AS DATE)) END), COALESCE(CASE WHEN regexp_full_match(DATEDECL, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATEDECL, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATEDECL, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATEDECL, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATEDECL, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATEDECL, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATEDECL, '%d/%m/%Y') AS DATE)) END)) AS delay FROM claim_openings)
SELECT CANAL, count(*) AS declared, avg(delay) AS avg_delay, CAST(max(delay) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE delay > 30) / count(*) AS late_share, count(*) FILTER (WHERE delay < 0) AS negative
FROM r WHERE delay IS NOT NULL GROUP BY CANAL
