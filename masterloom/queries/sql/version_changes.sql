-- uses: version_articles
WITH pairs AS (
    SELECT
        coalesce(n.period, o.next_period) AS period,
        coalesce(n.currency, o.currency) AS currency,
        coalesce(n.partnum, o.partnum) AS partnum,
        coalesce(n.previous_period, o.period) AS previous_period,
        CASE
            WHEN o.period IS NULL THEN 'added'
            WHEN n.period IS NULL THEN 'removed'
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
    FROM version_articles o
    FULL JOIN version_articles n
        ON o.currency = n.currency AND o.next_period = n.period
        AND o.partnum IS NOT DISTINCT FROM n.partnum
)
SELECT * FROM pairs
WHERE period IS NOT NULL AND previous_period IS NOT NULL AND changed_columns IS DISTINCT FROM ''
