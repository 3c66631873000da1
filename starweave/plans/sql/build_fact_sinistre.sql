-- build_fact_sinistre: reference statement of what the job returns (DuckDB, extract tables as views).
WITH s0 AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
s AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESURV, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESURV, '%d/%m/%Y') AS DATE)) END) AS ds, COALESCE(CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_OUVERTURE, '%d/%m/%Y') AS DATE)) END) AS dov, COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END) AS dcl FROM s0),
dd AS (WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
d AS (SELECT COALESCE(CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESURV, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESURV, '%d/%m/%Y') AS DATE)) END) AS d FROM s UNION SELECT COALESCE(CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_OUVERTURE, '%d/%m/%Y') AS DATE)) END) FROM s UNION SELECT COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END) FROM s),
k AS (SELECT d FROM d WHERE d IS NOT NULL AND d <> DATE '1900-01-01'),
m AS (SELECT CAST(1 AS BIGINT) AS date_id, DATE '1900-01-01' AS date_valeur
      UNION ALL SELECT 1 + row_number() OVER (ORDER BY d), d FROM k)
SELECT date_id, date_valeur, CAST(year(date_valeur) AS INTEGER) AS annee, CAST(quarter(date_valeur) AS INTEGER) AS trimestre,
       CAST(month(date_valeur) AS INTEGER) AS mois, CAST(day(date_valeur) AS INTEGER) AS jour,
       CAST(isodow(date_valeur) AS INTEGER) AS jour_semaine FROM m),
da AS (WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
k AS (SELECT DISTINCT ASSURE AS nom_assure, IMMATRICULATION_ASSURE AS immatriculation FROM s
      WHERE ASSURE IS NOT NULL AND IMMATRICULATION_ASSURE IS NOT NULL
        AND NOT (ASSURE = 'UNKNOWN' AND IMMATRICULATION_ASSURE = 'UNK'))
SELECT CAST(1 AS BIGINT) AS id, 'UNKNOWN' AS nom_assure, 'UNK' AS immatriculation
UNION ALL SELECT 1 + row_number() OVER (ORDER BY nom_assure, immatriculation), nom_assure, immatriculation FROM k),
di AS (WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
f AS (SELECT CODEINTE AS code_intermediaire, INTERMEDIAIRE AS nom_intermediaire,
             row_number() OVER (PARTITION BY CODEINTE ORDER BY src_file, src_line) AS rn
      FROM s WHERE CODEINTE IS NOT NULL AND CODEINTE <> 'UNKNOWN'),
k AS (SELECT code_intermediaire, nom_intermediaire FROM f WHERE rn = 1)
SELECT CAST(1 AS BIGINT) AS id, 'UNKNOWN' AS code_intermediaire, 'UNK' AS nom_intermediaire
UNION ALL SELECT 1 + row_number() OVER (ORDER BY code_intermediaire), code_intermediaire, nom_intermediaire FROM k),
dl AS (WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
k AS (SELECT DISTINCT LIEUSINI AS code_lieusini FROM s WHERE LIEUSINI IS NOT NULL AND LIEUSINI <> 'UNKNOWN')
SELECT CAST(1 AS BIGINT) AS id, 'UNKNOWN' AS code_lieusini, 'UNK' AS libelle_lieu
UNION ALL SELECT 1 + row_number() OVER (ORDER BY code_lieusini), code_lieusini, code_lieusini FROM k),
dp AS (WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
k AS (SELECT DISTINCT NUMPOLICE AS numero_police FROM s WHERE NUMPOLICE IS NOT NULL AND NUMPOLICE <> 'UNKNOWN')
SELECT CAST(1 AS BIGINT) AS id, 'UNKNOWN' AS numero_police
UNION ALL SELECT 1 + row_number() OVER (ORDER BY numero_police), numero_police FROM k),
dc AS (WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
k AS (SELECT DISTINCT CODNATSI AS libelle_canal FROM s WHERE CODNATSI IS NOT NULL AND CODNATSI <> 'UNKNOWN')
SELECT CAST(1 AS BIGINT) AS id, 'UNKNOWN' AS libelle_canal
UNION ALL SELECT 1 + row_number() OVER (ORDER BY libelle_canal), libelle_canal FROM k),
dg AS (WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures)),
k AS (SELECT DISTINCT CODEGARA AS code_garantie FROM s WHERE CODEGARA IS NOT NULL AND CODEGARA <> 'UNKNOWN')
SELECT CAST(1 AS BIGINT) AS id, 'UNKNOWN' AS code_garantie
UNION ALL SELECT 1 + row_number() OVER (ORDER BY code_garantie), code_garantie FROM k)
SELECT s.src_file, s.src_line,
       COALESCE(d1.date_id, 1) AS fk_date_survenance, COALESCE(d2.date_id, 1) AS fk_date_ouverture,
       COALESCE(d3.date_id, 1) AS fk_date_cloture, COALESCE(da.id, 1) AS fk_assure, COALESCE(di.id, 1) AS fk_intermediaire,
       COALESCE(dl.id, 1) AS fk_lieu_survenance, COALESCE(dp.id, 1) AS fk_police, COALESCE(dc.id, 1) AS fk_canal,
       COALESCE(dg.id, 1) AS fk_garantie, (CASE WHEN regexp_full_match(s.MNT_RESERVE, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(s.MNT_RESERVE AS DECIMAL(18,2)) END) AS montant_reserve, (CASE WHEN regexp_full_match(s.MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(s.MNT_REGLEMENT AS DECIMAL(18,2)) END) AS montant_reglement,
       s.MOTIF AS motif_cloture, s.USER_CLOTURE AS user_cloture
FROM s
LEFT JOIN dd d1 ON d1.date_valeur = s.ds LEFT JOIN dd d2 ON d2.date_valeur = s.dov LEFT JOIN dd d3 ON d3.date_valeur = s.dcl
LEFT JOIN da ON da.nom_assure = s.ASSURE AND da.immatriculation = s.IMMATRICULATION_ASSURE
LEFT JOIN di ON di.code_intermediaire = s.CODEINTE LEFT JOIN dl ON dl.code_lieusini = s.LIEUSINI
LEFT JOIN dp ON dp.numero_police = s.NUMPOLICE LEFT JOIN dc ON dc.libelle_canal = s.CODNATSI
LEFT JOIN dg ON dg.code_garantie = s.CODEGARA
