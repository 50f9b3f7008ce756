WITH filled AS (
    SELECT
        *,
        coalesce(level3, (
            SELECT level3 FROM price_catalog WHERE level3 IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS new_level3,
        coalesce(unspsccode, (
            SELECT unspsccode FROM price_catalog WHERE unspsccode IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS new_unspsc
    FROM price_catalog
)
SELECT
    src_row, new_level3 AS level3, new_unspsc AS unspsccode,
    filled.level3 IS DISTINCT FROM new_level3 AS level3_filled,
    filled.unspsccode IS DISTINCT FROM new_unspsc AS unspsc_filled
FROM filled
