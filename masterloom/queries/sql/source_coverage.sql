WITH in_catalog AS (
    SELECT partnum, count(*) AS n, bool_or(qtyamount = 1 AND volumeprice IS DISTINCT FROM 0) AS sold
    FROM price_catalog GROUP BY 1
), in_items AS (
    SELECT item_number AS partnum, count(*) AS n FROM item_master GROUP BY 1
), in_shop AS (
    SELECT partnum, count(DISTINCT reading_id) AS n FROM shop_prices GROUP BY 1
)
SELECT
    partnum, coalesce(c.n, 0) AS catalog_rows, coalesce(i.n, 0) AS item_rows,
    coalesce(s.n, 0) AS readings, coalesce(sold, false) AS sellable
FROM in_catalog c FULL JOIN in_items i USING (partnum) FULL JOIN in_shop s USING (partnum)
WHERE partnum IS NOT NULL
