-- uses: label_deliveries
SELECT l.*, d.run_at
FROM label_deliveries l JOIN catalog_deliveries d USING (delivery_id)
WHERE row_count > 0
