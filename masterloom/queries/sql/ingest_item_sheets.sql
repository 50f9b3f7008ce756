-- uses: sheet_rows
SELECT file_name, line_no, cells[1] AS item_number, cells[2] AS commodity, cells[3] AS eccn
FROM sheet_rows
WHERE kind = 'items' AND accepted AND good
