-- uses: label_deliveries, history_rows
WITH counted AS (
    SELECT
        delivery_id, period, currency, is_current, row_count,
        count(*) - count(volumeprice) AS null_prices,
        count(*) - count(level3) AS null_level3
    FROM label_deliveries JOIN history_rows USING (delivery_id)
    GROUP BY ALL
)
SELECT
    d.delivery_id, b.delivery_id AS baseline_delivery_id, d.row_count, d.null_prices, d.null_level3,
    coalesce(5 * d.row_count < 4 * b.row_count, false) AS too_short,
    coalesce(10 * greatest(
        d.null_prices * b.row_count - b.null_prices * d.row_count,
        d.null_level3 * b.row_count - b.null_level3 * d.row_count
    ) > d.row_count * b.row_count, false) AS too_many_gaps,
    NOT (too_short OR too_many_gaps) AS passed
FROM counted d
LEFT JOIN counted b ON b.is_current AND b.currency = d.currency AND b.period < d.period
QUALIFY row_number() OVER (PARTITION BY d.delivery_id ORDER BY b.period DESC) = 1
