-- uses: versions, delivered_articles
WITH remaining AS (
    SELECT period, currency, delivery_id
    FROM label_deliveries JOIN catalog_deliveries USING (delivery_id)
    WHERE row_count > 0 AND run_at <= TIMESTAMP '2025-05-05'
    QUALIFY row_number() OVER (
        PARTITION BY period, currency ORDER BY run_at DESC, delivery_id DESC
    ) = 1
)
SELECT
    period, currency, v.delivery_id AS old_delivery_id, r.delivery_id,
    CASE
        WHEN r.delivery_id IS NULL THEN 'removed'
        WHEN r.delivery_id = v.delivery_id THEN 'kept'
        ELSE 'restored'
    END AS action,
    count(src_row) AS articles,
    count(price) AS priced_articles,
    count(DISTINCT [level2]) FILTER (src_row IS NOT NULL) AS catalog_groups
FROM versions v
LEFT JOIN remaining r USING (period, currency)
LEFT JOIN delivered_articles a ON a.delivery_id = r.delivery_id
GROUP BY period, currency, v.delivery_id, r.delivery_id
