-- top_policies_by_paid: reference statement of what the job returns (DuckDB, extract tables as views).
WITH p AS (SELECT (CASE WHEN POLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE POLICE END) AS POLICE, CAST(sum((CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END)) AS DECIMAL(28,2)) AS paid, count(*) AS payments
           FROM claim_payments WHERE (CASE WHEN POLICE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE POLICE END) IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY paid DESC, POLICE ASC) AS INTEGER) AS rank, POLICE, paid, payments
               FROM p WHERE paid IS NOT NULL) WHERE rank <= 100
