-- uses: audit_sample, catalog_currency, coded_articles, stream_latest_shop_prices
WITH checks AS (
    SELECT coalesce(s.price = round_even(r.observed_price * 100, 0) / 100, false) AS agrees
    FROM audit_sample s
    LEFT JOIN (
        SELECT * FROM stream_latest_shop_prices WHERE currency = (SELECT code FROM catalog_currency)
    ) r ON s.partnum = r.partnum
)
SELECT
    '2025-07' AS period, code AS currency, '2025' || code || '-JUL' AS artifact,
    (SELECT count(*) FROM price_catalog) AS archived_rows,
    (SELECT count(*) FROM coded_articles) AS published_rows,
    (SELECT count(*) FROM coded_articles WHERE eccn IS NULL) AS missing_eccn,
    (SELECT count(*) FROM checks) AS checked,
    (SELECT count(*) FROM checks WHERE NOT agrees) AS failed,
    (SELECT bool_and(agrees) FROM checks) AS passed
FROM catalog_currency
