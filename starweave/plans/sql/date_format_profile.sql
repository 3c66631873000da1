-- date_format_profile: reference statement of what the job returns (DuckDB, extract tables as views).
WITH c AS (SELECT 'claim_payments' AS table_name, column_name, value FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)) FROM claim_payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) UNION ALL SELECT 'claim_reopenings' AS table_name, column_name, value FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)) FROM claim_reopenings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) UNION ALL SELECT 'claim_openings' AS table_name, column_name, value FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)) FROM claim_openings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) UNION ALL SELECT 'claim_closures' AS table_name, column_name, value FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)) FROM claim_closures) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
d AS (SELECT * FROM c WHERE contains(column_name, 'DATE') OR column_name IN ('DATEDECL', 'DATRECCO', 'DATESURV', 'DATESAIS', 'DATEVALI', 'DATESIGN'))
SELECT table_name, column_name,
  CASE WHEN (CASE WHEN value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE value END) IS NULL THEN 'missing'
       WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL THEN 'iso_date'
       WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_datetime'
       WHEN regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(value, '%m/%d/%Y') IS NOT NULL THEN 'month_first'
       WHEN regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(value, '%d/%m/%Y') IS NOT NULL THEN 'day_first'
       ELSE 'malformed' END AS format_class, count(*) AS rows
FROM d GROUP BY ALL
