-- workbook_sheet_shapes: reference statement of what the job returns (DuckDB, extract tables as views).
WITH h AS (SELECT DISTINCT ON (book_path, sheet_name, col_no) book_path, sheet_name, col_no,
        COALESCE(text_value, CASE WHEN num_value = floor(num_value) THEN CAST(CAST(num_value AS BIGINT) AS VARCHAR) ELSE CAST(num_value AS VARCHAR) END,
                 CASE WHEN bool_value THEN 'True' WHEN NOT bool_value THEN 'False' END,
                 CASE WHEN strftime(date_value, '%H:%M:%S') = '00:00:00' THEN strftime(date_value, '%Y-%m-%d') ELSE strftime(date_value, '%Y-%m-%d %H:%M:%S') END) AS raw_header
 FROM workbook_cells WHERE row_no = 0),
hs AS (SELECT book_path, sheet_name, list(raw_header ORDER BY col_no) AS headers FROM h GROUP BY 1, 2),
r AS (SELECT book_path, sheet_name, count(DISTINCT row_no) FILTER (WHERE row_no > 0) AS data_rows FROM workbook_cells GROUP BY 1, 2)
SELECT r.book_path, r.sheet_name, COALESCE(hs.headers, []) AS headers, r.data_rows
FROM r LEFT JOIN hs ON r.book_path = hs.book_path AND r.sheet_name = hs.sheet_name
