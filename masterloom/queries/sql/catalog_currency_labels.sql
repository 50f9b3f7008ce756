-- uses: catalog_currency
SELECT curr, count(*) AS row_count, (SELECT code FROM catalog_currency) AS currency
FROM price_catalog
GROUP BY curr
