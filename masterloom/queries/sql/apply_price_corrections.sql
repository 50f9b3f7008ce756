-- uses: reconcile_all_prices
SELECT
    partnum,
    if(corrected, observed_price, r.price) AS price,
    r.price AS catalog_price,
    if(corrected, observed_at, NULL) AS corrected_at
FROM (
    SELECT *, observed_price > 0 AND price IS DISTINCT FROM observed_price AS corrected
    FROM reconcile_all_prices
) r
