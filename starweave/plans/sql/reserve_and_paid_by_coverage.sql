-- reserve_and_paid_by_coverage: reference statement of what the job returns (DuckDB, extract tables as views).
WITH g AS (SELECT (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, count(*) AS closures, CAST(sum((CASE WHEN regexp_full_match(MNT_RESERVE, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_RESERVE AS DECIMAL(18,2)) END)) AS DECIMAL(28,2)) AS reserve,
                  CAST(sum((CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END)) AS DECIMAL(28,2)) AS paid
           FROM claim_closures GROUP BY 1)
SELECT CODEGARA, closures, reserve, paid,
       CASE WHEN reserve <> 0 THEN CAST(paid AS DOUBLE) / CAST(reserve AS DOUBLE) END AS paid_ratio FROM g
