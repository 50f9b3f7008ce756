-- uses: articles, load_crosswalk
SELECT v5_1, count(src_row) AS articles
FROM load_crosswalk LEFT JOIN articles ON eclass = v5_1
GROUP BY v5_1
