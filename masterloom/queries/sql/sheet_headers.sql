-- uses: sheet_records
SELECT
    file_name, kind,
    if(kind = 'items', ['Item Number', 'Commodity', 'ECCN'], [
        'PARTNUM', 'PTITLE', 'QTYAMOUNT', 'VOLUMEPRICE', 'CURR', 'PRODUCTIMAGE', 'PAGELINK',
        'UNITS', 'LEVEL2', 'LEVEL3', 'LEVEL4', 'PRODUCTWEIGHT', 'UNSPSCCODE', 'ECLASS', 'KEYWORDS'
    ]) AS required,
    [trim(field, ' ') FOR field IN coalesce(header, [])] AS headers,
    list_sort([wanted FOR wanted IN required IF NOT list_contains(headers, wanted)]) AS lacking
FROM (
    SELECT file_name, kind, any_value(fields) FILTER (line_no = header_line) AS header
    FROM sheet_records
    GROUP BY file_name, kind
)
