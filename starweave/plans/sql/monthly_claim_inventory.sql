-- monthly_claim_inventory: reference statement of what the job returns (DuckDB, extract tables as views).
WITH o AS (SELECT SINISTRE AS claim, min(COALESCE(CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CREATION_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CREATION_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CREATION_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CREATION_OUVERTURE, '%d/%m/%Y') AS DATE)) END)) AS opened FROM claim_openings
           WHERE SINISTRE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') GROUP BY 1 HAVING opened IS NOT NULL),
c AS (SELECT NUMESINI AS claim, COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END) AS closed FROM claim_closures),
r AS (SELECT NUMESINI AS claim, COALESCE(CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_REOUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_REOUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_REOUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_REOUVERTURE, '%d/%m/%Y') AS DATE)) END) AS reopened FROM claim_reopenings),
m AS (SELECT CAST(range AS DATE) AS month, last_day(CAST(range AS DATE)) AS month_end
      FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
s AS (SELECT month, o.claim, (SELECT max(closed) FROM c WHERE c.claim = o.claim AND closed <= month_end) AS closed,
             (SELECT max(reopened) FROM r WHERE r.claim = o.claim AND reopened <= month_end) AS reopened
      FROM m JOIN o ON opened <= month_end)
SELECT month, (SELECT count(*) FROM o WHERE date_trunc('month', opened) = month) AS opened,
       (SELECT count(DISTINCT claim) FROM c JOIN o USING (claim) WHERE date_trunc('month', closed) = month) AS closed,
       (SELECT count(DISTINCT claim) FROM r JOIN o USING (claim) WHERE date_trunc('month', reopened) = month) AS reopened,
       (SELECT count(*) FROM s WHERE s.month = m.month AND (s.closed IS NULL OR s.reopened > s.closed)) AS open_at_end
FROM m
