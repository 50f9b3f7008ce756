-- uses: version_articles, filled_deliveries
SELECT
    period, currency, delivery_id,
    (SELECT count(*) FROM version_articles a WHERE a.delivery_id = v.delivery_id) AS articles,
    (SELECT count(price) FROM version_articles a WHERE a.delivery_id = v.delivery_id)
        AS priced_articles,
    (SELECT count(*) FROM filled_deliveries d WHERE d.period = v.period AND d.currency = v.currency)
        AS log_entries
FROM versions v
