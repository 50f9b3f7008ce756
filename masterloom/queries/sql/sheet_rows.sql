-- uses: sheet_headers
-- The data lines of all uploads, with their cells in the order of the required columns.
SELECT
    r.file_name, r.line_no, r.line_text, r.kind,
    len(lacking) = 0 AS accepted,
    [nullif(fields[list_position(headers, wanted)], '') FOR wanted IN required] AS cells,
    CASE
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) <> len(headers) THEN 'wrong_field_count'
        WHEN r.kind = 'items' THEN NULL
        WHEN cells[3] NOT SIMILAR TO '-?[0-9]{1,9}' THEN 'bad_number_in_qtyamount'
        WHEN cells[4] NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN 'bad_number_in_volumeprice'
        WHEN cells[12] NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN 'bad_number_in_productweight'
    END AS reason,
    reason IS NULL AS good
FROM sheet_records r JOIN sheet_headers USING (file_name)
WHERE line_no > header_line AND line_text <> ''
