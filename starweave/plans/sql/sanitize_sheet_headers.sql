-- sanitize_sheet_headers: reference statement of what the job returns (DuckDB, extract tables as views).
WITH h AS (SELECT DISTINCT ON (book_path, sheet_name, col_no) book_path, sheet_name, col_no,
        COALESCE(text_value, CASE WHEN num_value = floor(num_value) THEN CAST(CAST(num_value AS BIGINT) AS VARCHAR) ELSE CAST(num_value AS VARCHAR) END,
                 CASE WHEN bool_value THEN 'True' WHEN NOT bool_value THEN 'False' END,
                 CASE WHEN strftime(date_value, '%H:%M:%S') = '00:00:00' THEN strftime(date_value, '%Y-%m-%d') ELSE strftime(date_value, '%Y-%m-%d %H:%M:%S') END) AS raw_header
 FROM workbook_cells WHERE row_no = 0),
c AS (SELECT *, upper(regexp_replace(raw_header, '[^a-zA-Z0-9_]', '', 'g')) AS clean_name FROM h)
SELECT book_path, sheet_name, col_no, raw_header, clean_name, clean_name = '' AS is_empty,
       count(*) OVER (PARTITION BY book_path, sheet_name, clean_name) > 1 AS collides FROM c
