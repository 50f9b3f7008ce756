-- uses: article_descriptions
SELECT
    description_short, count(*) AS articles, count(DISTINCT description_long) AS long_texts,
    first(a.partnum ORDER BY src_row) AS first_partnum
FROM articles a JOIN article_descriptions d ON a.partnum IS NOT DISTINCT FROM d.partnum
GROUP BY description_short
HAVING long_texts > 1
