-- assign_surrogate_ids: reference statement of what the job returns (DuckDB, extract tables as views).
WITH s AS (SELECT src_file, src_line, src_mtime, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
b AS (SELECT *, CASE WHEN src_mtime < TIMESTAMPTZ '2023-01-01 00:00:00+00' THEN 1 ELSE 2 END AS b FROM s),
k AS (
  SELECT 'dim_date' AS dimension, strftime(d, '%Y-%m-%d') AS key_1, NULL::VARCHAR AS key_2, NULL::VARCHAR AS attr, b, src_file, src_line
  FROM (SELECT COALESCE(CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESURV, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESURV, '%d/%m/%Y') AS DATE)) END) AS d, b, src_file, src_line FROM b UNION ALL SELECT COALESCE(CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_OUVERTURE, '%d/%m/%Y') AS DATE)) END), b, src_file, src_line FROM b
        UNION ALL SELECT COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END), b, src_file, src_line FROM b) WHERE d IS NOT NULL
  UNION ALL SELECT 'dim_assure', ASSURE, IMMATRICULATION_ASSURE, NULL, b, src_file, src_line FROM b WHERE ASSURE IS NOT NULL AND IMMATRICULATION_ASSURE IS NOT NULL
  UNION ALL SELECT 'dim_intermediaire', CODEINTE, NULL, INTERMEDIAIRE, b, src_file, src_line FROM b WHERE CODEINTE IS NOT NULL
  UNION ALL SELECT 'dim_lieu_surv', LIEUSINI, NULL, LIEUSINI, b, src_file, src_line FROM b WHERE LIEUSINI IS NOT NULL
  UNION ALL SELECT 'dim_police', NUMPOLICE, NULL, NULL, b, src_file, src_line FROM b WHERE NUMPOLICE IS NOT NULL
  UNION ALL SELECT 'dim_canal', CODNATSI, NULL, NULL, b, src_file, src_line FROM b WHERE CODNATSI IS NOT NULL
  UNION ALL SELECT 'dim_garantie', CODEGARA, NULL, NULL, b, src_file, src_line FROM b WHERE CODEGARA IS NOT NULL),
sent AS (SELECT * FROM (VALUES ('dim_date', '1900-01-01', NULL, NULL), ('dim_assure', 'UNKNOWN', 'UNK', NULL),
         ('dim_intermediaire', 'UNKNOWN', NULL, 'UNK'), ('dim_lieu_surv', 'UNKNOWN', NULL, 'UNK'), ('dim_police', 'UNKNOWN', NULL, NULL),
         ('dim_canal', 'UNKNOWN', NULL, NULL), ('dim_garantie', 'UNKNOWN', NULL, NULL)) t(dimension, key_1, key_2, attr)),
firstb AS (SELECT dimension, key_1, key_2, min(b) AS batch FROM k GROUP BY ALL),
attrs AS (SELECT k.dimension, k.key_1, k.key_2, arg_min(k.attr, (k.src_file, k.src_line)) AS a0,
                 first(k.attr ORDER BY k.src_file, k.src_line) AS attr
          FROM k JOIN firstb f ON k.dimension = f.dimension AND k.key_1 = f.key_1
               AND k.key_2 IS NOT DISTINCT FROM f.key_2 AND k.b = f.batch GROUP BY ALL),
nonsent AS (SELECT f.*, a.attr FROM firstb f JOIN attrs a ON f.dimension = a.dimension AND f.key_1 = a.key_1 AND f.key_2 IS NOT DISTINCT FROM a.key_2
            WHERE NOT EXISTS (SELECT 1 FROM sent WHERE sent.dimension = f.dimension AND sent.key_1 = f.key_1
                              AND sent.key_2 IS NOT DISTINCT FROM f.key_2)),
m1 AS (SELECT dimension, 1 + count(*) AS mx FROM nonsent WHERE batch = 1 GROUP BY dimension),
ids AS (
  SELECT dimension, key_1, key_2, attr, CAST(1 AS BIGINT) AS id, 1 AS batch FROM sent
  UNION ALL SELECT dimension, key_1, key_2, attr, 1 + row_number() OVER (PARTITION BY dimension ORDER BY key_1, key_2), 1 FROM nonsent WHERE batch = 1
  UNION ALL SELECT n.dimension, key_1, key_2, attr, COALESCE(m1.mx, 1) + row_number() OVER (PARTITION BY n.dimension ORDER BY key_1, key_2), 2
  FROM nonsent n LEFT JOIN m1 USING (dimension) WHERE batch = 2)
SELECT dimension AS dimension_name, key_1, key_2, CAST(id AS BIGINT) AS id, CAST(batch AS INTEGER) AS batch FROM ids
