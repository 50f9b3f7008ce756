-- uses: articles
SELECT
    row_number() OVER (ORDER BY md5(concat_ws(':', '42', partnum)), partnum) AS draw,
    partnum, price,
    'https://www.shop.example/product?partnumber=' || partnum AS check_url
FROM articles
QUALIFY draw <= count(*) OVER () // 1000
