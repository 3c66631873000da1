-- suspected_double_payments: reference statement of what the job returns (DuckDB, extract tables as views).
WITH p AS (SELECT DISTINCT * EXCLUDE (src_file, src_line, src_mtime) FROM claim_payments),
a AS (SELECT SINISTRE, CODEGARA, TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) AS amount, COALESCE(CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESAIS, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESAIS, '%d/%m/%Y') AS DATE)) END) AS entered
      FROM p WHERE SINISTRE NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') AND CODEGARA NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')
        AND (STATUT_REG IS NULL OR STATUT_REG NOT IN ('REJETE', 'ANNULE'))
        AND regexp_full_match(MNT_REGLEMENT, '[0-9]+([.][0-9]{1,2})?'))
SELECT SINISTRE, CODEGARA, amount, count(*) AS payments, CAST(amount * (count(*) - 1) AS DECIMAL(28,2)) AS excess,
       min(entered) AS first_entered, max(entered) AS last_entered
FROM a WHERE amount > 0 GROUP BY 1, 2, 3 HAVING count(*) > 1
