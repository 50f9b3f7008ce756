-- uses: catalog_rows
WITH breaks AS (
    SELECT * FROM catalog_rows
    WHERE partnum IS NOT NULL AND qtyamount >= 1 AND volumeprice > 0 AND isfinite(volumeprice)
    QUALIFY row_number() OVER (PARTITION BY partnum, qtyamount ORDER BY src_row) = 1
)
SELECT
    partnum, qtyamount AS qty_from, lead(qtyamount) OVER ladder - 1 AS qty_to, volumeprice,
    volumeprice / max(volumeprice) FILTER (qtyamount = 1) OVER ladder AS base_ratio,
    coalesce(volumeprice > lag(volumeprice) OVER ladder, false) AS price_rises
FROM breaks
WINDOW ladder AS (PARTITION BY partnum ORDER BY qtyamount)
