-- parse_claim_amounts: reference statement of what the job returns (DuckDB, extract tables as views).
WITH s AS (SELECT src_file, src_line, (CASE WHEN MNT_RESERVE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_RESERVE END) AS r, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS p
           FROM (SELECT * FROM claim_payments UNION ALL BY NAME SELECT * FROM claim_reopenings
                 UNION ALL BY NAME SELECT * FROM claim_openings UNION ALL BY NAME SELECT * FROM claim_closures))
SELECT src_file, src_line, (CASE WHEN regexp_full_match(r, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(r AS DECIMAL(18,2)) END) AS montant_reserve, (CASE WHEN regexp_full_match(p, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(p AS DECIMAL(18,2)) END) AS montant_reglement,
       COALESCE((r IS NOT NULL AND NOT regexp_full_match(r, '-?[0-9]+([.][0-9]{1,2})?')), false) AS reserve_malformed, COALESCE((p IS NOT NULL AND NOT regexp_full_match(p, '-?[0-9]+([.][0-9]{1,2})?')), false) AS reglement_malformed FROM s
