-- uses: fill_trade_codes
SELECT
    partnum, eccn, commodity,
    source_eccn IS NULL AND eccn IS NOT NULL AS eccn_guessed,
    source_commodity IS NULL AND commodity IS NOT NULL AS commodity_guessed
FROM fill_trade_codes
