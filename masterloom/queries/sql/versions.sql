-- uses: label_deliveries
SELECT
    delivery_id, period, currency,
    row_number() OVER series AS version_no,
    lag(period) OVER series AS previous_period,
    lead(period) OVER series AS next_period
FROM label_deliveries
WHERE is_current
WINDOW series AS (PARTITION BY currency ORDER BY period)
