-- uses: readings
SELECT partnum, currency, reading_id, observed_at, raw_price AS observed_price
FROM readings
WHERE partnum IS NOT NULL AND currency IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY partnum, currency ORDER BY observed_at DESC, reading_id DESC
) = 1
