-- claim_lifecycle_summary: reference statement of what the job returns (DuckDB, extract tables as views).
WITH e AS (
  SELECT (CASE WHEN SINISTRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE SINISTRE END) AS claim_no, COALESCE(CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CREATION_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CREATION_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CREATION_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CREATION_OUVERTURE, '%d/%m/%Y') AS DATE)) END) AS opened, NULL::DATE AS closed, NULL::DATE AS reopened, 0 AS payment, NULL::DECIMAL(18,2) AS amt FROM claim_openings
  UNION ALL SELECT (CASE WHEN SINISTRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE SINISTRE END), NULL, NULL, NULL, 1, (CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END) FROM claim_payments
  UNION ALL SELECT (CASE WHEN NUMESINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMESINI END), NULL, COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END), NULL, 0, NULL FROM claim_closures
  UNION ALL SELECT (CASE WHEN NUMESINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMESINI END), NULL, NULL, COALESCE(CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_REOUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_REOUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_REOUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_REOUVERTURE, '%d/%m/%Y') AS DATE)) END), 0, NULL FROM claim_reopenings),
g AS (SELECT claim_no, min(opened) AS first_opened, max(closed) AS last_closed, count(DISTINCT reopened) AS reopenings,
             CAST(sum(payment) AS BIGINT) AS payments, CAST(sum(amt) AS DECIMAL(28,2)) AS paid, max(reopened) AS last_reopened
      FROM e WHERE claim_no IS NOT NULL GROUP BY claim_no)
SELECT claim_no, first_opened, last_closed, reopenings, payments, paid,
       CASE WHEN last_closed IS NULL OR COALESCE(last_reopened > last_closed, false) THEN 'OPEN' ELSE 'CLOSED' END AS status
FROM g
