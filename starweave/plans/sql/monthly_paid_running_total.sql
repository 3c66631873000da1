-- monthly_paid_running_total: reference statement of what the job returns (DuckDB, extract tables as views).
WITH m AS (SELECT (CASE WHEN CODEGARA IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEGARA END) AS CODEGARA, CAST(date_trunc('month', COALESCE(CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESAIS, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESAIS, '%d/%m/%Y') AS DATE)) END)) AS DATE) AS pay_month,
                  CAST(COALESCE(sum((CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END)), 0) AS DECIMAL(28,2)) AS paid
           FROM claim_payments WHERE COALESCE(CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESAIS, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESAIS, '%d/%m/%Y') AS DATE)) END) IS NOT NULL GROUP BY 1, 2)
SELECT CODEGARA, pay_month, paid,
       CAST(sum(paid) OVER (PARTITION BY CODEGARA ORDER BY pay_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_paid
FROM m
