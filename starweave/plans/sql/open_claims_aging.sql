-- open_claims_aging: reference statement of what the job returns (DuckDB, extract tables as views).
WITH o AS (SELECT (CASE WHEN SINISTRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE SINISTRE END) AS claim_no, min(COALESCE(CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CREATION_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CREATION_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CREATION_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CREATION_OUVERTURE, '%d/%m/%Y') AS DATE)) END)) AS first_opened FROM claim_openings
           WHERE (CASE WHEN SINISTRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE SINISTRE END) IS NOT NULL GROUP BY 1),
c AS (SELECT (CASE WHEN NUMESINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMESINI END) AS claim_no, max(COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END)) AS last_closed FROM claim_closures
      WHERE (CASE WHEN NUMESINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMESINI END) IS NOT NULL GROUP BY 1),
r AS (SELECT (CASE WHEN NUMESINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMESINI END) AS claim_no, max(COALESCE(CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_REOUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_REOUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_REOUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_REOUVERTURE, '%d/%m/%Y') AS DATE)) END)) AS last_reopened FROM claim_reopenings
      WHERE (CASE WHEN NUMESINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMESINI END) IS NOT NULL GROUP BY 1),
s AS (SELECT o.claim_no, o.first_opened, date_diff('day', o.first_opened, DATE '2025-12-28') AS age
      FROM o LEFT JOIN c USING (claim_no) LEFT JOIN r USING (claim_no)
      WHERE c.claim_no IS NULL OR COALESCE(r.last_reopened > c.last_closed, false))
SELECT CASE WHEN first_opened IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE 'over_365' END AS age_band,
       count(DISTINCT claim_no) AS open_claims
FROM s GROUP BY 1
