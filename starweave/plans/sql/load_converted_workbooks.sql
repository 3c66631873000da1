-- load_converted_workbooks: reference statement of what the job returns (DuckDB, extract tables as views).
WITH conv AS (
WITH h AS (SELECT DISTINCT ON (book_path, sheet_name, col_no) book_path, sheet_name, col_no,
        COALESCE(text_value, CASE WHEN num_value = floor(num_value) THEN CAST(CAST(num_value AS BIGINT) AS VARCHAR) ELSE CAST(num_value AS VARCHAR) END,
                 CASE WHEN bool_value THEN 'True' WHEN NOT bool_value THEN 'False' END,
                 CASE WHEN strftime(date_value, '%H:%M:%S') = '00:00:00' THEN strftime(date_value, '%Y-%m-%d') ELSE strftime(date_value, '%Y-%m-%d %H:%M:%S') END) AS raw_header
 FROM workbook_cells WHERE row_no = 0),
c AS (SELECT *, upper(regexp_replace(raw_header, '[^a-zA-Z0-9_]', '', 'g')) AS clean_name FROM h),
f AS (SELECT *, clean_name = '' AS is_empty, count(*) OVER (PARTITION BY book_path, sheet_name, clean_name) > 1 AS collides FROM c),
bad AS (SELECT DISTINCT book_path, sheet_name FROM f WHERE is_empty OR collides),
v AS (SELECT book_path, sheet_name, row_no, col_no,
        COALESCE(translate(text_value, 'éÉàÀèÈçÇôÔ', 'EEAAEECCOO'),
                 CASE WHEN num_value = floor(num_value) THEN CAST(CAST(num_value AS BIGINT) AS VARCHAR) ELSE CAST(num_value AS VARCHAR) END,
                 CASE WHEN bool_value THEN 'True' WHEN NOT bool_value THEN 'False' END,
                 CASE WHEN strftime(date_value, '%H:%M:%S') = '00:00:00' THEN strftime(date_value, '%Y-%m-%d') ELSE strftime(date_value, '%Y-%m-%d %H:%M:%S') END) AS value
      FROM workbook_cells WHERE row_no > 0)
SELECT v.sheet_name, v.book_path, v.row_no, f.clean_name AS column_name, v.value
FROM v JOIN f ON v.book_path = f.book_path AND v.sheet_name = f.sheet_name AND v.col_no = f.col_no
WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.book_path = v.book_path AND bad.sheet_name = v.sheet_name)),
s AS (SELECT book_path, sheet_name, row_no,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'DATESURV') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'DATESURV') END) AS DATESURV,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'DATE_OUVERTURE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'DATE_OUVERTURE') END) AS DATE_OUVERTURE,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'DATE_CLOTURE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'DATE_CLOTURE') END) AS DATE_CLOTURE,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'ASSURE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'ASSURE') END) AS ASSURE,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'IMMATRICULATION_ASSURE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'IMMATRICULATION_ASSURE') END) AS IMMATRICULATION_ASSURE,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'CODEINTE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'CODEINTE') END) AS CODEINTE,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'INTERMEDIAIRE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'INTERMEDIAIRE') END) AS INTERMEDIAIRE,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'LIEUSINI') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'LIEUSINI') END) AS LIEUSINI,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'NUMPOLICE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'NUMPOLICE') END) AS NUMPOLICE,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'CODNATSI') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'CODNATSI') END) AS CODNATSI,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'CODEGARA') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'CODEGARA') END) AS CODEGARA,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'MNT_RESERVE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'MNT_RESERVE') END) AS MNT_RESERVE,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'MNT_REGLEMENT') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'MNT_REGLEMENT') END) AS MNT_REGLEMENT,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'MOTIF') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'MOTIF') END) AS MOTIF,
       (CASE WHEN max(value) FILTER (WHERE column_name = 'USER_CLOTURE') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE max(value) FILTER (WHERE column_name = 'USER_CLOTURE') END) AS USER_CLOTURE
      FROM conv GROUP BY book_path, sheet_name, row_no)
SELECT book_path, sheet_name, row_no, COALESCE(COALESCE(CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESURV, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESURV, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESURV, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESURV, '%d/%m/%Y') AS DATE)) END), DATE '1900-01-01') AS date_survenance,
       COALESCE(COALESCE(CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_OUVERTURE, '%d/%m/%Y') AS DATE)) END), DATE '1900-01-01') AS date_ouverture, COALESCE(COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END), DATE '1900-01-01') AS date_cloture,
       CASE WHEN ASSURE IS NULL OR IMMATRICULATION_ASSURE IS NULL THEN 'UNKNOWN' ELSE ASSURE END AS nom_assure,
       CASE WHEN ASSURE IS NULL OR IMMATRICULATION_ASSURE IS NULL THEN 'UNK' ELSE IMMATRICULATION_ASSURE END AS immatriculation,
       COALESCE(CODEINTE, 'UNKNOWN') AS code_intermediaire, COALESCE(LIEUSINI, 'UNKNOWN') AS code_lieusini,
       COALESCE(NUMPOLICE, 'UNKNOWN') AS numero_police, COALESCE(CODNATSI, 'UNKNOWN') AS libelle_canal,
       COALESCE(CODEGARA, 'UNKNOWN') AS code_garantie, (CASE WHEN regexp_full_match(MNT_RESERVE, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_RESERVE AS DECIMAL(18,2)) END) AS montant_reserve, (CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END) AS montant_reglement,
       MOTIF AS motif_cloture, USER_CLOTURE AS user_cloture
FROM s
