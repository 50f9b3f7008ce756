-- uses: version_articles
SELECT
    n.period, n.currency, n.level2, n.previous_period,
    count(*) AS articles,
    count(*) FILTER (n.price > o.price) AS raised,
    count(*) FILTER (n.price < o.price) AS lowered,
    exp(avg(ln(n.price / o.price))) AS price_index
FROM version_articles n
JOIN version_articles o
    ON o.currency = n.currency AND o.period = n.previous_period AND o.partnum = n.partnum
WHERE n.price > 0 AND o.price > 0 AND isfinite(n.price) AND isfinite(o.price)
GROUP BY 1, 2, 3, 4
