-- uses: ingest_item_sheets
SELECT row_number() OVER (ORDER BY file_name, line_no) AS src_row, * FROM ingest_item_sheets
