-- uses: uploaded_catalog AS catalogs, uploaded_items AS items, masters
SELECT * EXCLUDE (catalog_id) FROM masters
