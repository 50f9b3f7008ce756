-- uses: history_rows
SELECT delivery_id AS catalog_id, * FROM history_rows
