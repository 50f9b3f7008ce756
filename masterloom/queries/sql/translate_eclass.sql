-- uses: articles, load_crosswalk
SELECT a.partnum, a.eclass AS v5_1, v6_0, v6_2, v7_0, v7_1, v10_0_1, v10_1
FROM articles a LEFT JOIN load_crosswalk x ON a.eclass = x.v5_1
