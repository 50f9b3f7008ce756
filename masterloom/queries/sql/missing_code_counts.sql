-- uses: coded_articles
SELECT 'eccn' AS column_name, count(*) - count(eccn) AS null_count FROM coded_articles
UNION ALL
SELECT 'commodity', count(*) - count(commodity) FROM coded_articles
