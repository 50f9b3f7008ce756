-- uses: readings, articles
SELECT r.*, a.src_row IS NOT NULL AS listed, a.price, a.price <> r.shop_price AS wrong
FROM readings r LEFT JOIN articles a USING (partnum)
WHERE r.currency = 'EUR' AND r.observed_at >= TIMESTAMP '2025-07-01'
