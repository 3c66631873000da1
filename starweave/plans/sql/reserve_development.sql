-- reserve_development: reference statement of what the job returns (DuckDB, extract tables as views).
WITH r AS (SELECT (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA,
                  COALESCE((CASE WHEN regexp_full_match(MONTANT_RESERVE_DEBUT_P, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MONTANT_RESERVE_DEBUT_P AS DECIMAL(18,2)) END), 0) + COALESCE((CASE WHEN regexp_full_match(MONTANT_RESERVE_DEBUT_H, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MONTANT_RESERVE_DEBUT_H AS DECIMAL(18,2)) END), 0) AS initial,
                  COALESCE((CASE WHEN regexp_full_match(MONTANT_RESERVE_P, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MONTANT_RESERVE_P AS DECIMAL(18,2)) END), 0) + COALESCE((CASE WHEN regexp_full_match(MONTANT_RESERVE_H, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MONTANT_RESERVE_H AS DECIMAL(18,2)) END), 0) AS current FROM claim_openings)
SELECT CODEGARA, count(*) AS openings, CAST(sum(initial) AS DECIMAL(28,2)) AS initial_reserve,
       CAST(sum(current) AS DECIMAL(28,2)) AS current_reserve, CAST(sum(current) - sum(initial) AS DECIMAL(28,2)) AS change
FROM r GROUP BY CODEGARA
