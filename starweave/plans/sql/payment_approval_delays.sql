-- payment_approval_delays: reference statement of what the job returns (DuckDB, extract tables as views).
WITH r AS (SELECT (CASE WHEN UTILVALI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE UTILVALI END) AS UTILVALI, date_diff('day', COALESCE(CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESAIS, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESAIS, '%d/%m/%Y') AS DATE)) END), COALESCE(CASE WHEN regexp_full_match(DATEVALI, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATEVALI, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATEVALI, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATEVALI, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATEVALI, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATEVALI, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATEVALI, '%d/%m/%Y') AS DATE)) END)) AS e2v,
                  date_diff('day', COALESCE(CASE WHEN regexp_full_match(DATEVALI, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATEVALI, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATEVALI, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATEVALI, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATEVALI, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATEVALI, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATEVALI, '%d/%m/%Y') AS DATE)) END), COALESCE(CASE WHEN regexp_full_match(DATESIGN, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESIGN, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESIGN, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESIGN, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESIGN, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESIGN, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESIGN, '%d/%m/%Y') AS DATE)) END)) AS v2s FROM claim_payments)
SELECT UTILVALI, count(*) AS payments, count(e2v) AS validated, avg(e2v) AS avg_entry_to_validation,
       count(v2s) AS signed, avg(v2s) AS avg_validation_to_signature, CAST(max(e2v) AS INTEGER) AS max_entry_to_validation
FROM r GROUP BY UTILVALI
