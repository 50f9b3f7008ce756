-- uses: judged_readings
SELECT reading_id, partnum, observed_at, price, shop_price AS observed_price
FROM judged_readings
WHERE wrong
