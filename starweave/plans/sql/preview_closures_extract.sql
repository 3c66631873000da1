-- preview_closures_extract: reference statement of what the job returns (DuckDB, extract tables as views).
SELECT * FROM claim_closures ORDER BY src_file, src_line LIMIT 5
