-- uses: articles
SELECT
    partnum,
    replace(productimage, 'http://www.shop.example/images/small/', '') AS image_small,
    replace(large_url, 'http://www.shop.example/images/large/', '') AS image_large,
    large_url AS image_large_url,
    'normal' AS image_purpose, 'Thumbnail' AS image_descr, 'image/jpeg' AS image_type,
    pagelink AS page_url, 'detail' AS page_purpose, 'url' AS page_type, 'Web URL' AS page_descr
FROM (
    SELECT *, regexp_replace(
        replace(productimage, '/small/', '/large/'), '([-_])sm(\.[A-Za-z0-9]+)$', '\1lrg\2'
    ) AS large_url
    FROM articles
)
