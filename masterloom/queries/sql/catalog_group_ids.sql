SELECT
    level2,
    200 + row_number() OVER (ORDER BY min(src_row)) AS catalog_group_id,
    min(src_row) AS first_src_row
FROM price_catalog
GROUP BY level2
