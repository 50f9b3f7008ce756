-- uses: articles
SELECT src_row, 'page ' || pagelink AS hub FROM articles WHERE pagelink <> ''
UNION ALL
SELECT src_row, 'image ' || productimage FROM articles
WHERE productimage <> '' AND NOT ends_with(productimage, '/noimage-sm.jpg')
