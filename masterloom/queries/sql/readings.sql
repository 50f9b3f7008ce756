-- Each shop reading once, with its price as read and to the cent.
SELECT DISTINCT
    reading_id, partnum, currency, observed_at,
    if(observed_price::TEXT LIKE '%nan', NULL, observed_price) AS raw_price,
    round_even(raw_price * 100, 0) / 100 AS shop_price
FROM shop_prices
