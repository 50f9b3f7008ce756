-- The current catalog, with NaN as null. NaN is recognised by its text, because DuckDB may answer
-- isnan() from Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(volumeprice::TEXT LIKE '%nan', NULL, volumeprice) AS volumeprice,
    if(productweight::TEXT LIKE '%nan', NULL, productweight) AS productweight
)
FROM price_catalog
