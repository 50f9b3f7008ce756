-- uses: sheet_rows
SELECT file_name, line_no, reason, line_text FROM sheet_rows WHERE accepted AND NOT good
