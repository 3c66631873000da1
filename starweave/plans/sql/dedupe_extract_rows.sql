-- dedupe_extract_rows: reference statement of what the job returns (DuckDB, extract tables as views).
SELECT 'claim_payments' AS table_name, f.src_file, f.src_line, n AS copies FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)), count(*) AS n, min({'src_file': src_file, 'src_line': src_line}) AS f FROM claim_payments GROUP BY ALL) UNION ALL SELECT 'claim_reopenings' AS table_name, f.src_file, f.src_line, n AS copies FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)), count(*) AS n, min({'src_file': src_file, 'src_line': src_line}) AS f FROM claim_reopenings GROUP BY ALL) UNION ALL SELECT 'claim_openings' AS table_name, f.src_file, f.src_line, n AS copies FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)), count(*) AS n, min({'src_file': src_file, 'src_line': src_line}) AS f FROM claim_openings GROUP BY ALL) UNION ALL SELECT 'claim_closures' AS table_name, f.src_file, f.src_line, n AS copies FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)), count(*) AS n, min({'src_file': src_file, 'src_line': src_line}) AS f FROM claim_closures GROUP BY ALL)
