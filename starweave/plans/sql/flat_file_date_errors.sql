-- flat_file_date_errors: reference statement of what the job returns (DuckDB, extract tables as views).
SELECT src_file, src_line, column_name, value
FROM (UNPIVOT (SELECT src_file, src_line, DATESURV, DATE_OUVERTURE, DATE_CLOTURE FROM claim_closures)
      ON DATESURV, DATE_OUVERTURE, DATE_CLOTURE INTO NAME column_name VALUE value)
WHERE value IS NOT NULL AND COALESCE(CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(value, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(value, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(value, '%m/%d/%Y') AS DATE), CAST(try_strptime(value, '%d/%m/%Y') AS DATE)) END) IS NULL
