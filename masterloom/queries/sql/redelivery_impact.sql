-- uses: filled_deliveries, delivered_articles
WITH redeliveries AS (
    SELECT
        delivery_id,
        lag(delivery_id) OVER (PARTITION BY period, currency ORDER BY run_at, delivery_id)
            AS replaced_delivery_id,
        period, currency
    FROM filled_deliveries
    QUALIFY replaced_delivery_id IS NOT NULL
), kept AS (
    SELECT r.delivery_id, o.price IS DISTINCT FROM n.price AS repriced
    FROM redeliveries r
    JOIN delivered_articles n ON n.delivery_id = r.delivery_id
    JOIN delivered_articles o
        ON o.delivery_id = r.replaced_delivery_id AND o.partnum IS NOT DISTINCT FROM n.partnum
), counted AS (
    SELECT
        *,
        (SELECT count(*) FROM delivered_articles WHERE delivery_id = r.delivery_id) AS newer,
        (SELECT count(*) FROM delivered_articles WHERE delivery_id = r.replaced_delivery_id)
            AS older,
        (SELECT count(*) FROM kept WHERE delivery_id = r.delivery_id) AS in_both,
        (SELECT count(*) FROM kept WHERE delivery_id = r.delivery_id AND repriced) AS moved
    FROM redeliveries r
)
SELECT
    delivery_id, replaced_delivery_id, period, currency,
    newer - in_both AS added, older - in_both AS removed,
    moved AS repriced, in_both - moved AS same_price
FROM counted
