-- paid_share_by_nature: reference statement of what the job returns (DuckDB, extract tables as views).
WITH g AS (SELECT (CASE WHEN CODNATSI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODNATSI END) AS CODNATSI, count(*) AS payments, CAST(COALESCE(sum((CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END)), 0) AS DECIMAL(28,2)) AS paid
           FROM claim_payments GROUP BY 1)
SELECT CODNATSI, payments, paid, CAST(paid AS DOUBLE) / CAST((SELECT sum(paid) FROM g) AS DOUBLE) AS paid_share FROM g
