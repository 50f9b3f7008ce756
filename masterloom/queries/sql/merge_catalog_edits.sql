-- uses: catalog_rows
SELECT * FROM catalog_rows WHERE src_row NOT IN (SELECT src_row FROM catalog_edits)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_id, edited_at, is_delete) REPLACE (
    if(volumeprice::TEXT LIKE '%nan', NULL, volumeprice) AS volumeprice,
    if(productweight::TEXT LIKE '%nan', NULL, productweight) AS productweight
)
FROM catalog_edits
QUALIFY row_number() OVER (PARTITION BY src_row ORDER BY edited_at DESC, edit_id DESC) = 1
    AND NOT is_delete
