-- load_report: reference statement of what the job returns (DuckDB, extract tables as views).
WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
d AS (SELECT COALESCE(CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESURV, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESURV, '%d/%m/%Y') AS DATE)) END) AS d FROM s UNION SELECT COALESCE(CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_OUVERTURE, '%d/%m/%Y') AS DATE)) END) FROM s UNION SELECT COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END) FROM s UNION SELECT DATE '1900-01-01'),
m AS (
  SELECT 'dim_date' AS t, count(*) AS n FROM d WHERE d IS NOT NULL
  UNION ALL SELECT 'dim_assure', count(*) FROM (SELECT ASSURE, IMMATRICULATION_ASSURE FROM s WHERE ASSURE IS NOT NULL AND IMMATRICULATION_ASSURE IS NOT NULL UNION SELECT 'UNKNOWN', 'UNK')
  UNION ALL SELECT 'dim_intermediaire', count(*) FROM (SELECT CODEINTE FROM s WHERE CODEINTE IS NOT NULL UNION SELECT 'UNKNOWN')
  UNION ALL SELECT 'dim_lieu_surv', count(*) FROM (SELECT LIEUSINI FROM s WHERE LIEUSINI IS NOT NULL UNION SELECT 'UNKNOWN')
  UNION ALL SELECT 'dim_police', count(*) FROM (SELECT NUMPOLICE FROM s WHERE NUMPOLICE IS NOT NULL UNION SELECT 'UNKNOWN')
  UNION ALL SELECT 'dim_canal', count(*) FROM (SELECT CODNATSI FROM s WHERE CODNATSI IS NOT NULL UNION SELECT 'UNKNOWN')
  UNION ALL SELECT 'dim_garantie', count(*) FROM (SELECT CODEGARA FROM s WHERE CODEGARA IS NOT NULL UNION SELECT 'UNKNOWN'))
SELECT 'rows_read_claim_payments' AS metric, (SELECT count(*) FROM claim_payments) AS value
UNION ALL SELECT 'rows_read_claim_reopenings', (SELECT count(*) FROM claim_reopenings)
UNION ALL SELECT 'rows_read_claim_openings', (SELECT count(*) FROM claim_openings)
UNION ALL SELECT 'rows_read_claim_closures', (SELECT count(*) FROM claim_closures)
UNION ALL SELECT 'rows_read', (SELECT count(*) FROM s)
UNION ALL SELECT 'facts_attempted', (SELECT count(*) FROM s)
UNION ALL SELECT 'facts_written', (SELECT count(*) FROM s)
UNION ALL SELECT 'members_' || t, n FROM m
UNION ALL SELECT 'malformed_amounts', (SELECT count(*) FILTER (WHERE (MNT_RESERVE IS NOT NULL AND NOT regexp_full_match(MNT_RESERVE, '-?[0-9]+([.][0-9]{1,2})?'))) + count(*) FILTER (WHERE (MNT_REGLEMENT IS NOT NULL AND NOT regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?'))) FROM s)
