-- uses: articles, stream_latest_shop_prices
SELECT
    *,
    CASE
        WHEN price = observed_price THEN 'match'
        WHEN price <> observed_price THEN 'mismatch'
        ELSE 'missing'
    END AS status
FROM (
    SELECT
        a.partnum, a.price, round_even(r.observed_price * 100, 0) / 100 AS observed_price,
        observed_at
    FROM articles a
    LEFT JOIN stream_latest_shop_prices r ON a.partnum = r.partnum AND r.currency = 'EUR'
)
