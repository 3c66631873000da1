-- broker_loss_ratio_by_year: reference statement of what the job returns (DuckDB, extract tables as views).
WITH r AS (WITH s AS (SELECT src_file, src_line, (CASE WHEN DATESURV IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATESURV END) AS DATESURV, (CASE WHEN DATE_OUVERTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_OUVERTURE END) AS DATE_OUVERTURE, (CASE WHEN DATE_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE DATE_CLOTURE END) AS DATE_CLOTURE,
       (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS IMMATRICULATION_ASSURE, (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE,
       (CASE WHEN INTERMEDIAIRE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE INTERMEDIAIRE END) AS INTERMEDIAIRE, (CASE WHEN LIEUSINI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE LIEUSINI END) AS LIEUSINI, (CASE WHEN NUMPOLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE NUMPOLICE END) AS NUMPOLICE, (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI,
       (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS MNT_RESERVE, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS MNT_REGLEMENT, (CASE WHEN MOTIF IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MOTIF END) AS MOTIF,
       (CASE WHEN USER_CLOTURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE USER_CLOTURE END) AS USER_CLOTURE
FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
      UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures))
SELECT src_file, src_line, COALESCE(COALESCE(CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESURV, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESURV, '%d/%m/%Y') AS DATE)) END), DATE '1900-01-01') AS date_survenance,
       COALESCE(COALESCE(CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_OUVERTURE, '%d/%m/%Y') AS DATE)) END), DATE '1900-01-01') AS date_ouverture, COALESCE(COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END), DATE '1900-01-01') AS date_cloture,
       CASE WHEN ASSURE IS NULL OR IMMATRICULATION_ASSURE IS NULL THEN 'UNKNOWN' ELSE ASSURE END AS nom_assure,
       CASE WHEN ASSURE IS NULL OR IMMATRICULATION_ASSURE IS NULL THEN 'UNK' ELSE IMMATRICULATION_ASSURE END AS immatriculation,
       COALESCE(CODEINTE, 'UNKNOWN') AS code_intermediaire, COALESCE(LIEUSINI, 'UNKNOWN') AS code_lieusini,
       COALESCE(NUMPOLICE, 'UNKNOWN') AS numero_police, COALESCE(CODNATSI, 'UNKNOWN') AS libelle_canal,
       COALESCE(CODEGARA, 'UNKNOWN') AS code_garantie, (CASE WHEN regexp_full_match(MNT_RESERVE, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_RESERVE AS DECIMAL(18,2)) END) AS montant_reserve, (CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END) AS montant_reglement,
       MOTIF AS motif_cloture, USER_CLOTURE AS user_cloture
FROM s)
SELECT code_intermediaire, CAST(year(date_survenance) AS INTEGER) AS annee, count(*) AS lines,
       CAST(sum(montant_reserve) AS DECIMAL(28,2)) AS reserve, CAST(sum(montant_reglement) AS DECIMAL(28,2)) AS paid,
       CASE WHEN sum(montant_reserve) <> 0
            THEN CAST(sum(montant_reglement) AS DOUBLE) / CAST(sum(montant_reserve) AS DOUBLE) END AS paid_ratio
FROM r GROUP BY 1, 2
