-- load_claim_events: reference statement of what the job returns (DuckDB, extract tables as views).
WITH payments AS (
  SELECT min({'file': src_file, 'line': src_line}) AS place, COLUMNS(* EXCLUDE (src_file, src_line, src_mtime))
  FROM claim_payments GROUP BY ALL),
openings AS (
  SELECT min({'file': src_file, 'line': src_line}) AS place, COLUMNS(* EXCLUDE (src_file, src_line, src_mtime))
  FROM claim_openings GROUP BY ALL),
closures AS (
  SELECT min({'file': src_file, 'line': src_line}) AS place, COLUMNS(* EXCLUDE (src_file, src_line, src_mtime))
  FROM claim_closures GROUP BY ALL),
reopenings AS (
  SELECT min({'file': src_file, 'line': src_line}) AS place, COLUMNS(* EXCLUDE (src_file, src_line, src_mtime))
  FROM claim_reopenings GROUP BY ALL),
events AS (
  SELECT place, 'PAYMENT' AS event, DATESAIS AS day_event, DATE_SURVENANCE AS day_loss, SINISTRE AS claim,
         POLICE AS policy, CODNATSI AS nature, CANAL AS channel, IMMATRICULATION_ASSURE AS plate, CODEINTE AS broker,
         LIEUSINI AS place_of_loss, CODEGARA AS coverage, MNT_REGLEMENT AS amount_paid
  FROM payments
  UNION ALL BY NAME
  SELECT place, 'OPENING' AS event, DATE_CREATION_OUVERTURE AS day_event, DATE_SURVENANCE AS day_loss,
         SINISTRE AS claim, POLICE AS policy, CODNATSI AS nature, CANAL AS channel, ASSURE AS insured,
         IMMATRICULATION_ASSURE AS plate, CODEINTE AS broker, LIEUSINI AS place_of_loss, CODEGARA AS coverage,
         MONTANT_RESERVE_P AS amount_reserve, MONTANT_RESERVE_H AS amount_more
  FROM openings
  UNION ALL BY NAME
  SELECT place, 'CLOSURE' AS event, DATE_CLOTURE AS day_event, DATESURV AS day_loss, NUMESINI AS claim,
         NUMPOLICE AS policy, CODNATSI AS nature, ASSURE AS insured, IMMATRICULATION_ASSURE AS plate,
         CODEINTE AS broker, LIEUSINI AS place_of_loss, CODEGARA AS coverage, MNT_RESERVE AS amount_reserve
  FROM closures
  UNION ALL BY NAME
  SELECT place, 'REOPENING' AS event, DATE_REOUVERTURE AS day_event, DATESURV AS day_loss, NUMESINI AS claim,
         NUMPOLICE AS policy, CODNATSI AS nature, ASSURE AS insured, IMMATRICULATION_ASSURE AS plate,
         CODEINTE AS broker, LIEUSINI AS place_of_loss, CODEGARA AS coverage, MNT_RESERVE AS amount_reserve
  FROM reopenings),
present AS (
  SELECT place, event,
         CASE WHEN COLUMNS(* EXCLUDE (place, event)) IN (
           '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN',
           '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN') THEN NULL
         ELSE COLUMNS(* EXCLUDE (place, event)) END AS "\0"
  FROM events),
amounts AS (
  SELECT * EXCLUDE (amount_paid, amount_reserve, amount_more),
         CASE WHEN regexp_full_match(COLUMNS('^amount_'), '-?[0-9]+([.][0-9]{1,2})?')
              THEN TRY_CAST(COLUMNS('^amount_') AS DECIMAL(18,2)) END AS "\0"
  FROM present),
dated AS (
  SELECT * EXCLUDE (day_event, day_loss),
         COALESCE(
           CASE WHEN regexp_full_match(COLUMNS('^day_'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(COLUMNS('^day_'), '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(COLUMNS('^day_'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(COLUMNS('^day_'), '%Y-%m-%d %H:%M:%S') AS DATE) END,
           CASE WHEN regexp_full_match(COLUMNS('^day_'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN COALESCE(CAST(try_strptime(COLUMNS('^day_'), '%m/%d/%Y') AS DATE),
                              CAST(try_strptime(COLUMNS('^day_'), '%d/%m/%Y') AS DATE)) END,
           DATE '1900-01-01') AS "\0"
  FROM amounts)
SELECT place.file AS src_file, place.line AS src_line, event, day_event AS date_evenement, day_loss AS date_survenance,
       COALESCE(claim, 'UNKNOWN') AS numero_sinistre, COALESCE(policy, 'UNKNOWN') AS numero_police,
       COALESCE(nature, 'UNKNOWN') AS code_nature, COALESCE(channel, 'UNKNOWN') AS libelle_canal,
       CASE WHEN insured IS NULL OR plate IS NULL THEN 'UNKNOWN' ELSE insured END AS nom_assure,
       CASE WHEN insured IS NULL OR plate IS NULL THEN 'UNK' ELSE plate END AS immatriculation,
       COALESCE(broker, 'UNKNOWN') AS code_intermediaire, COALESCE(place_of_loss, 'UNKNOWN') AS code_lieusini,
       COALESCE(coverage, 'UNKNOWN') AS code_garantie, amount_paid AS montant_reglement,
       CASE WHEN COALESCE(amount_reserve, amount_more) IS NOT NULL
            THEN COALESCE(amount_reserve, 0) + COALESCE(amount_more, 0) END AS montant_reserve
FROM dated
