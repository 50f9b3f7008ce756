-- uses: articles, first_items
SELECT a.*, i.src_row IS NOT NULL AS matched, i.eccn, i.commodity
FROM articles a
LEFT JOIN first_items i ON a.partnum IS NOT DISTINCT FROM i.item_number
