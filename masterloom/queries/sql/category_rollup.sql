-- uses: articles
SELECT
    (3 - grouping(level2) - grouping(level3) - grouping(level4))::INT AS depth,
    level2, level3, level4,
    count(*) AS articles, count(price) AS priced_articles,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM articles
GROUP BY ROLLUP (level2, level3, level4)
