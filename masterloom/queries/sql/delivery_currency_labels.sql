SELECT *, count(*) FILTER (known) OVER (PARTITION BY delivery_id) > 1 AS mixed
FROM (
    SELECT
        delivery_id, curr, count(*) AS row_count,
        coalesce(curr IN ('Dollar', 'Euro', 'GBPound'), false) AS known
    FROM catalog_history
    GROUP BY delivery_id, curr
)
