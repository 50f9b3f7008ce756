-- uses: sheet_rows
SELECT
    h.file_name, h.kind,
    len(lacking) = 0 AS accepted,
    nullif(array_to_string(lacking, ','), '') AS missing_columns,
    count(line_no) AS data_lines,
    if(len(lacking) = 0, count(*) FILTER (NOT good), NULL) AS bad_lines,
    if(len(lacking) = 0, min(line_no) FILTER (NOT good), NULL) AS first_bad_line
FROM sheet_headers h LEFT JOIN sheet_rows USING (file_name)
GROUP BY h.file_name, h.kind, lacking
