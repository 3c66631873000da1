-- duplicate_rows_by_extract: reference statement of what the job returns (DuckDB, extract tables as views).
SELECT table_name, CAST(rows AS BIGINT) AS rows, distinct_rows, CAST(copy_rows AS BIGINT) AS copy_rows, CAST(largest_group AS BIGINT) AS largest_group FROM (SELECT 'claim_payments' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copy_rows, max(n) AS largest_group FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)), count(*) AS n FROM claim_payments GROUP BY ALL) UNION ALL SELECT 'claim_reopenings' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copy_rows, max(n) AS largest_group FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)), count(*) AS n FROM claim_reopenings GROUP BY ALL) UNION ALL SELECT 'claim_openings' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copy_rows, max(n) AS largest_group FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)), count(*) AS n FROM claim_openings GROUP BY ALL) UNION ALL SELECT 'claim_closures' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS copy_rows, max(n) AS largest_group FROM (SELECT COLUMNS(* EXCLUDE (src_file, src_line, src_mtime)), count(*) AS n FROM claim_closures GROUP BY ALL))
