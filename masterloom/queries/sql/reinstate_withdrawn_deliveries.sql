-- uses: filled_deliveries, delivered_articles
WITH met AS (
    SELECT
        period, currency, delivery_id, run_at,
        run_at < TIMESTAMP '2025-06-01' AS early,
        early AND run_at > TIMESTAMP '2025-03-10' AS withdrawn,
        withdrawn AND run_at < TIMESTAMP '2025-05-01' AS still_withdrawn
    FROM filled_deliveries
),
standing AS (
    SELECT
        period, currency,
        last(delivery_id ORDER BY run_at, delivery_id) FILTER (early) AS at_first,
        last(delivery_id ORDER BY run_at, delivery_id) FILTER (early AND NOT withdrawn) AS rolled_back,
        last(delivery_id ORDER BY run_at, delivery_id) FILTER (NOT withdrawn) AS caught_up,
        last(delivery_id ORDER BY run_at, delivery_id) FILTER (NOT still_withdrawn) AS at_last
    FROM met
    GROUP BY period, currency
),
events AS (
    SELECT period, currency, if(early, 1, 3) AS stage, run_at, 'CREATED' AS action, delivery_id
    FROM met
    UNION ALL
    SELECT period, currency, 2, NULL, if(rolled_back IS NULL, 'REMOVED', 'RESTORED'), rolled_back
    FROM standing WHERE rolled_back IS DISTINCT FROM at_first
    UNION ALL
    SELECT period, currency, 4, NULL, 'REINSTATED', at_last
    FROM standing WHERE at_last IS DISTINCT FROM caught_up
)
SELECT
    period, currency,
    row_number() OVER history AS entry_no,
    action, delivery_id,
    CASE WHEN lead(action) OVER history IS NULL THEN (
        SELECT count(*) FROM delivered_articles a WHERE a.delivery_id = at_last
    ) END AS articles
FROM events JOIN standing USING (period, currency)
WINDOW history AS (PARTITION BY period, currency ORDER BY stage, run_at, delivery_id)
