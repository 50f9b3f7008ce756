-- uses: sheet_rows
SELECT
    file_name, line_no, cells[1] AS partnum, cells[2] AS ptitle,
    try_cast(cells[3] AS INT) AS qtyamount, try_cast(cells[4] AS DOUBLE) AS volumeprice,
    cells[5] AS curr, cells[6] AS productimage, cells[7] AS pagelink, cells[8] AS units,
    cells[9] AS level2, cells[10] AS level3, cells[11] AS level4,
    try_cast(cells[12] AS DOUBLE) AS productweight,
    cells[13] AS unspsccode, cells[14] AS eclass, cells[15] AS keywords
FROM sheet_rows
WHERE kind = 'catalog' AND accepted AND good
