-- fold_workbook_accents: reference statement of what the job returns (DuckDB, extract tables as views).
SELECT book_path, sheet_name, row_no, col_no, translate(text_value, 'éÉàÀèÈçÇôÔ', 'EEAAEECCOO') AS folded
FROM workbook_cells WHERE text_value IS NOT NULL
