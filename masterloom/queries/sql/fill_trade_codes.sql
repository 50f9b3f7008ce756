-- uses: coded_articles, missing_trade_codes
SELECT
    a.partnum, a.level2, a.matched, a.eccn AS source_eccn, a.commodity AS source_commodity,
    coalesce(a.eccn, g.fill_eccn) AS eccn,
    coalesce(a.commodity, g.fill_commodity) AS commodity
FROM coded_articles a JOIN missing_trade_codes g ON a.level2 IS NOT DISTINCT FROM g.level2
