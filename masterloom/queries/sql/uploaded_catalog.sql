-- uses: ingest_catalog_sheets
SELECT 0 AS catalog_id, row_number() OVER (ORDER BY file_name, line_no) AS src_row, *
FROM ingest_catalog_sheets
