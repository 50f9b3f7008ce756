-- uses: articles
SELECT
    c.src_row, c.partnum,
    CASE
        WHEN c.volumeprice = 0 THEN 'zero_price'
        WHEN c.qtyamount IS DISTINCT FROM 1 THEN 'other_quantity'
        ELSE 'duplicate'
    END AS reason,
    a.src_row AS kept_src_row,
    reason = 'duplicate' AND c.volumeprice IS DISTINCT FROM a.volumeprice AS price_conflict
FROM catalog_rows c LEFT JOIN articles a ON c.partnum IS NOT DISTINCT FROM a.partnum
WHERE c.src_row IS DISTINCT FROM a.src_row
