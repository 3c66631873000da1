-- insured_with_many_plates: reference statement of what the job returns (DuckDB, extract tables as views).
WITH r AS (SELECT (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END) AS ASSURE, (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) AS plate FROM claim_openings
           UNION ALL SELECT (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END), (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) FROM claim_closures
           UNION ALL SELECT (CASE WHEN ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE ASSURE END), (CASE WHEN IMMATRICULATION_ASSURE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE IMMATRICULATION_ASSURE END) FROM claim_reopenings)
SELECT ASSURE, list_sort(list(DISTINCT plate)) AS plates, CAST(count(DISTINCT plate) AS INTEGER) AS plate_count
FROM r WHERE ASSURE IS NOT NULL AND plate IS NOT NULL GROUP BY ASSURE HAVING count(DISTINCT plate) >= 2
