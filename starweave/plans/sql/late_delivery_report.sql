-- late_delivery_report: reference statement of what the job returns (DuckDB, extract tables as views).
WITH e AS (SELECT 'claim_payments' AS table_name, src_file, src_mtime, COALESCE(CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESAIS, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESAIS, '%d/%m/%Y') AS DATE)) END) AS ev FROM claim_payments
           UNION ALL SELECT 'claim_openings', src_file, src_mtime, COALESCE(CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CREATION_OUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CREATION_OUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CREATION_OUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CREATION_OUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CREATION_OUVERTURE, '%d/%m/%Y') AS DATE)) END) FROM claim_openings
           UNION ALL SELECT 'claim_closures', src_file, src_mtime, COALESCE(CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_CLOTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_CLOTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_CLOTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_CLOTURE, '%d/%m/%Y') AS DATE)) END) FROM claim_closures
           UNION ALL SELECT 'claim_reopenings', src_file, src_mtime, COALESCE(CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_REOUVERTURE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_REOUVERTURE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_REOUVERTURE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_REOUVERTURE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_REOUVERTURE, '%d/%m/%Y') AS DATE)) END) FROM claim_reopenings),
f AS (SELECT *, CAST(strptime(regexp_extract(src_file, '_([0-9]{8})_[^_]*$', 1), '%Y%m%d') AS DATE) AS file_date FROM e)
SELECT table_name, src_file, file_date, min(src_mtime) AS delivered_at,
       CAST(date_diff('day', file_date, CAST(timezone('UTC', min(src_mtime)) AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS rows, count(*) FILTER (WHERE ev < file_date - INTERVAL 6 DAY) AS late_rows,
       count(*) FILTER (WHERE ev IS NULL) AS undated_rows
FROM f GROUP BY table_name, src_file, file_date
