-- uses: articles
SELECT
    level2,
    row_number() OVER (PARTITION BY level2 ORDER BY md5(concat_ws(':', '42', partnum)), partnum)
        AS draw,
    partnum, price,
    count(*) OVER (PARTITION BY level2) AS group_articles
FROM articles
QUALIFY draw <= (group_articles + 999) // 1000
