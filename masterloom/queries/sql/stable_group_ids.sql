WITH appearances AS (
    SELECT
        delivery_id, level2,
        200 + row_number() OVER (PARTITION BY delivery_id ORDER BY min(src_row))
            AS catalog_group_id,
        row_number() OVER (ORDER BY run_at, delivery_id, min(src_row)) AS appearance
    FROM catalog_history JOIN catalog_deliveries USING (delivery_id)
    GROUP BY delivery_id, run_at, level2
)
SELECT
    delivery_id, level2, catalog_group_id,
    200 + dense_rank() OVER (ORDER BY debut) AS stable_group_id
FROM (SELECT *, min(appearance) OVER (PARTITION BY level2) AS debut FROM appearances)
