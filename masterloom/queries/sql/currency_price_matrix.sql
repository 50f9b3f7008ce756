-- uses: version_articles
SELECT
    p.period, p.partnum,
    max(a.price) FILTER (v.currency = 'USD') AS price_usd,
    max(a.price) FILTER (v.currency = 'EUR') AS price_eur,
    max(a.price) FILTER (v.currency = 'GBP') AS price_gbp,
    max(a.price) FILTER (v.currency = 'SEK') AS price_sek,
    string_agg(v.currency, ',' ORDER BY v.currency) FILTER (a.src_row IS NULL) AS absent_from
FROM (SELECT DISTINCT period, partnum FROM version_articles) p
JOIN versions v ON v.period = p.period
LEFT JOIN version_articles a
    ON a.delivery_id = v.delivery_id AND a.partnum IS NOT DISTINCT FROM p.partnum
GROUP BY p.period, p.partnum
