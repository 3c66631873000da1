-- paid_by_broker_month: reference statement of what the job returns (DuckDB, extract tables as views).
WITH r AS (SELECT (CASE WHEN CODEINTE IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE CODEINTE END) AS CODEINTE, CAST(date_trunc('month', COALESCE(CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESAIS, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESAIS, '%d/%m/%Y') AS DATE)) END)) AS DATE) AS pay_month,
                  (CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END) AS amt, (CASE WHEN MNT_REGLEMENT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL ELSE MNT_REGLEMENT END) AS raw FROM claim_payments)
SELECT CODEINTE, pay_month, count(*) AS payments, CAST(sum(amt) AS DECIMAL(28,2)) AS paid,
       CAST(COALESCE(sum(amt) FILTER (WHERE amt < 0), 0) AS DECIMAL(28,2)) AS recoveries,
       count(*) FILTER (WHERE raw IS NOT NULL AND amt IS NULL) AS malformed_amounts
FROM r GROUP BY CODEINTE, pay_month
