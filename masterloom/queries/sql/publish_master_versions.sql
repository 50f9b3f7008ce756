-- uses: versions, delivered_catalogs AS catalogs, first_items AS items, masters
SELECT v.period, v.currency, v.delivery_id, m.* EXCLUDE (catalog_id)
FROM versions v JOIN masters m ON v.delivery_id = m.catalog_id
