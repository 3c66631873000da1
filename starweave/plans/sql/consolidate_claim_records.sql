-- consolidate_claim_records: reference statement of what the job returns (DuckDB, extract tables as views).
WITH stated AS (
  SELECT SINISTRE AS claim_no, POLICE AS policy, NULL AS insured, IMMATRICULATION_ASSURE AS plate, CODEINTE AS broker,
         CODNATSI AS nature, LIEUSINI AS place, DATE_SURVENANCE AS occurred, src_mtime, src_file, src_line FROM claim_payments
  UNION ALL SELECT SINISTRE, POLICE, ASSURE, IMMATRICULATION_ASSURE, CODEINTE, CODNATSI, LIEUSINI, DATE_SURVENANCE,
         src_mtime, src_file, src_line FROM claim_openings
  UNION ALL SELECT NUMESINI, NUMPOLICE, ASSURE, IMMATRICULATION_ASSURE, CODEINTE, CODNATSI, LIEUSINI, DATESURV,
         src_mtime, src_file, src_line FROM claim_closures
  UNION ALL SELECT NUMESINI, NUMPOLICE, ASSURE, IMMATRICULATION_ASSURE, CODEINTE, CODNATSI, LIEUSINI, DATESURV,
         src_mtime, src_file, src_line FROM claim_reopenings),
cells AS (
  SELECT * FROM (UNPIVOT stated ON policy, insured, plate, broker, nature, place, occurred INTO NAME attribute VALUE value)),
dated AS (
  SELECT claim_no, attribute, src_mtime, src_file, src_line,
         CASE WHEN attribute <> 'occurred' THEN value
              WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(value, '%Y-%m-%d') AS DATE) AS VARCHAR)
              WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(CAST(try_strptime(value, '%Y-%m-%d %H:%M:%S') AS DATE) AS VARCHAR)
              WHEN regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(CAST(COALESCE(try_strptime(value, '%m/%d/%Y'), try_strptime(value, '%d/%m/%Y')) AS DATE) AS VARCHAR)
         END AS value
  FROM cells WHERE trim(value, ' ') <> '' AND value NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')),
latest AS (
  SELECT claim_no, attribute, value FROM dated WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_no, attribute ORDER BY src_mtime DESC, src_file DESC, src_line DESC) = 1)
SELECT c.claim_no, max(value) FILTER (attribute = 'policy') AS policy, max(value) FILTER (attribute = 'insured') AS insured,
       max(value) FILTER (attribute = 'plate') AS plate, max(value) FILTER (attribute = 'broker') AS broker,
       max(value) FILTER (attribute = 'nature') AS nature, max(value) FILTER (attribute = 'place') AS place,
       CAST(max(value) FILTER (attribute = 'occurred') AS DATE) AS occurred
FROM (SELECT DISTINCT claim_no FROM stated WHERE trim(claim_no, ' ') <> '' AND claim_no NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) c
LEFT JOIN latest USING (claim_no) GROUP BY c.claim_no
