-- uses: article_media
SELECT
    productimage, image_small, image_large, image_large_url,
    count(*) AS articles,
    first(a.partnum ORDER BY src_row) AS first_partnum,
    image_large_url <> productimage AS has_large,
    regexp_matches(split_part(productimage, '?', 1), '(?i)\.jpe?g$') AS is_jpeg
FROM articles a JOIN article_media m ON a.partnum IS NOT DISTINCT FROM m.partnum
WHERE productimage IS NOT NULL
GROUP BY 1, 2, 3, 4
