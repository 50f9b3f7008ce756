-- uses: merge_catalog_edits
SELECT 'old' AS catalog_id, * FROM catalog_rows
UNION ALL BY NAME
SELECT 'new' AS catalog_id, * FROM merge_catalog_edits
