-- uses: filled_deliveries, delivered_articles, articles, readings
WITH issued AS (
    SELECT currency, run_at, delivery_id FROM filled_deliveries
    UNION ALL SELECT 'EUR', TIMESTAMP '2025-07-01', NULL
), offers AS (
    SELECT delivery_id, partnum, price FROM delivered_articles
    UNION ALL SELECT NULL, partnum, price FROM articles
), dated AS (
    SELECT r.*, c.delivery_id, c.run_at
    FROM readings r LEFT JOIN issued c ON c.currency = r.currency AND c.run_at <= r.observed_at
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY c.run_at DESC, c.delivery_id DESC NULLS FIRST
    ) = 1
)
SELECT
    reading_id, d.delivery_id, run_at, price,
    CASE
        WHEN run_at IS NULL THEN 'no_version'
        WHEN o.partnum IS NULL THEN 'not_listed'
        WHEN price IS NULL OR shop_price IS NULL THEN 'missing'
        WHEN price = shop_price THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM dated d
LEFT JOIN offers o
    ON run_at IS NOT NULL AND o.delivery_id IS NOT DISTINCT FROM d.delivery_id
    AND o.partnum = d.partnum
