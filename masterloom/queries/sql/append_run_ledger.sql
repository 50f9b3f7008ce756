-- uses: filled_deliveries
SELECT
    delivery_id, run_at::DATE AS run_date, 'CREATED' AS action, artifact,
    'master/period=' || period || '/currency=' || currency AS location
FROM filled_deliveries
