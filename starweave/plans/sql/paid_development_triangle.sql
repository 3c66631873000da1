-- paid_development_triangle: reference statement of what the job returns (DuckDB, extract tables as views).
WITH r AS (SELECT year(COALESCE(CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_SURVENANCE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_SURVENANCE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_SURVENANCE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_SURVENANCE, '%d/%m/%Y') AS DATE)) END)) AS occ_year, year(COALESCE(CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESAIS, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESAIS, '%d/%m/%Y') AS DATE)) END)) - year(COALESCE(CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATE_SURVENANCE, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATE_SURVENANCE, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATE_SURVENANCE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATE_SURVENANCE, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATE_SURVENANCE, '%d/%m/%Y') AS DATE)) END)) AS dev_year,
                  COALESCE(CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(DATESAIS, '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_full_match(DATESAIS, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN COALESCE(CAST(try_strptime(DATESAIS, '%m/%d/%Y') AS DATE), CAST(try_strptime(DATESAIS, '%d/%m/%Y') AS DATE)) END) AS pay, (CASE WHEN regexp_full_match(MNT_REGLEMENT, '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(MNT_REGLEMENT AS DECIMAL(18,2)) END) AS amt FROM claim_payments),
k AS (SELECT * FROM r WHERE occ_year IS NOT NULL AND pay IS NOT NULL AND amt IS NOT NULL AND dev_year >= 0 AND pay <= DATE '2025-12-31'),
cells AS (SELECT occ_year, dev_year, sum(amt) AS paid FROM k GROUP BY 1, 2),
grid AS (SELECT y.occ_year, d.dev_year FROM (SELECT DISTINCT occ_year FROM k WHERE occ_year <= 2025) y,
         LATERAL (SELECT unnest(range(0, 2025 - y.occ_year + 1)) AS dev_year) d)
SELECT CAST(g.occ_year AS INTEGER) AS occ_year, CAST(g.dev_year AS INTEGER) AS dev_year,
       CAST(COALESCE(c.paid, 0) AS DECIMAL(28,2)) AS paid,
       CAST(sum(COALESCE(c.paid, 0)) OVER (PARTITION BY g.occ_year ORDER BY g.dev_year) AS DECIMAL(28,2)) AS cumulative_paid
FROM grid g LEFT JOIN cells c ON g.occ_year = c.occ_year AND g.dev_year = c.dev_year
