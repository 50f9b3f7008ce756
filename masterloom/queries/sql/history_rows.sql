-- The delivered catalogs, with NaN as null.
SELECT * REPLACE (
    if(volumeprice::TEXT LIKE '%nan', NULL, volumeprice) AS volumeprice,
    if(productweight::TEXT LIKE '%nan', NULL, productweight) AS productweight
)
FROM catalog_history
