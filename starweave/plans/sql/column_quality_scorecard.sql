-- column_quality_scorecard: reference statement of what the job returns (DuckDB, extract tables as views).
WITH c AS (SELECT 'claim_payments' AS table_name, column_name, value FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)) FROM claim_payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) UNION ALL SELECT 'claim_reopenings' AS table_name, column_name, value FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)) FROM claim_reopenings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) UNION ALL SELECT 'claim_openings' AS table_name, column_name, value FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)) FROM claim_openings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) UNION ALL SELECT 'claim_closures' AS table_name, column_name, value FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)) FROM claim_closures) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE (CASE WHEN value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE value END) IS NULL) AS missing_rows,
       count(DISTINCT (CASE WHEN value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE value END)) AS distinct_values, CAST(max(length((CASE WHEN value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE value END))) AS INTEGER) AS max_length
FROM c GROUP BY 1, 2
