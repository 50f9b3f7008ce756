WITH contents AS (
    SELECT
        d.delivery_id, d.run_at,
        count(h.src_row) AS row_count,
        CASE
            WHEN bool_or(curr = 'Dollar') THEN 'USD'
            WHEN bool_or(curr = 'Euro') THEN 'EUR'
            WHEN bool_or(curr = 'GBPound') THEN 'GBP'
            ELSE 'SEK'
        END AS currency,
        strftime(d.run_at, '%Y-%m') AS period
    FROM catalog_deliveries d LEFT JOIN catalog_history h USING (delivery_id)
    GROUP BY d.delivery_id, d.run_at
)
SELECT
    delivery_id, row_count, currency, period,
    upper(strftime(run_at, '%b %Y')) AS folder_label,
    strftime(run_at, '%Y') || currency || '-' || upper(strftime(run_at, '%b')) AS artifact,
    row_count > 0 AND row_number() OVER (
        PARTITION BY period, currency, row_count > 0 ORDER BY run_at DESC, delivery_id DESC
    ) = 1 AS is_current
FROM contents
