-- uses: label_deliveries, history_rows
SELECT l.period, l.currency, l.delivery_id, h.* EXCLUDE (delivery_id)
FROM history_rows h JOIN label_deliveries l ON h.delivery_id = l.delivery_id
