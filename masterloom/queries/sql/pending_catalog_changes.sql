-- uses: articles, version_articles, catalog_currency
WITH pairs AS (
    SELECT
        coalesce(n.partnum, o.partnum) AS partnum,
        CASE
            WHEN o.src_row IS NULL THEN 'added'
            WHEN n.src_row IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(
            ',',
            if(o.price IS DISTINCT FROM n.price, 'price', NULL),
            if(o.ptitle IS DISTINCT FROM n.ptitle, 'ptitle', NULL),
            if(o.units IS DISTINCT FROM n.units, 'units', NULL),
            if(o.level2 IS DISTINCT FROM n.level2, 'level2', NULL),
            if(o.level3 IS DISTINCT FROM n.level3, 'level3', NULL),
            if(o.unspsccode IS DISTINCT FROM n.unspsccode, 'unspsccode', NULL),
            if(o.eclass IS DISTINCT FROM n.eclass, 'eclass', NULL)
        ) END AS changed_columns,
        o.price AS old_price,
        n.price AS new_price
    FROM (
        SELECT * FROM version_articles
        WHERE next_period IS NULL AND currency = (SELECT code FROM catalog_currency)
    ) o
    FULL JOIN articles n ON o.partnum IS NOT DISTINCT FROM n.partnum
)
SELECT * FROM pairs WHERE changed_columns IS DISTINCT FROM ''
