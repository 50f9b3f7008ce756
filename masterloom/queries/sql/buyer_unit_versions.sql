-- uses: article_units
WITH offered AS (
    SELECT unnest((SELECT list(DISTINCT buyer) FROM buyer_unit_names)) AS buyer, u.*, a.price
    FROM article_units u JOIN articles a ON u.partnum IS NOT DISTINCT FROM a.partnum
)
SELECT
    a.buyer, partnum,
    coalesce(o.unit_name, order_unit) AS order_unit_name,
    coalesce(c.unit_name, content_unit) AS content_unit_name,
    pack_quantity, price
FROM offered a
LEFT JOIN buyer_unit_names o ON o.buyer = a.buyer AND o.unit_code = a.order_unit
LEFT JOIN buyer_unit_names c ON c.buyer = a.buyer AND c.unit_code = a.content_unit
