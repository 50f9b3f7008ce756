-- The fields of every uploaded line; null where the quoting is broken.
WITH texts AS (
    SELECT
        file_name, line_no, line_text,
        split_part(file_name, '/', 1) AS kind,
        if(kind = 'items', 2, 1) AS header_line,
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS record
    FROM sheet_lines
    WHERE starts_with(file_name, 'catalog/') OR starts_with(file_name, 'items/')
)
SELECT
    * EXCLUDE (record),
    CASE WHEN regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM texts
