WITH subcategories AS (
    SELECT level2, level3 FROM price_catalog WHERE level3 IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY level2 ORDER BY count(*) DESC, level3) = 1
), half_filled AS (
    SELECT c.src_row, coalesce(c.level3, s.level3) AS level3, c.unspsccode
    FROM price_catalog c LEFT JOIN subcategories s ON c.level2 IS NOT DISTINCT FROM s.level2
), codes AS (
    SELECT level3, unspsccode FROM half_filled WHERE unspsccode IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY level3 ORDER BY count(*) DESC, unspsccode) = 1
)
SELECT h.src_row, h.level3, coalesce(h.unspsccode, c.unspsccode) AS unspsccode
FROM half_filled h LEFT JOIN codes c ON h.level3 IS NOT DISTINCT FROM c.level3
