-- uses: coded_articles
WITH voted AS (
    SELECT
        *,
        count(eccn) OVER (PARTITION BY level2, eccn) AS eccn_votes,
        count(commodity) OVER (PARTITION BY level2, commodity) AS commodity_votes
    FROM coded_articles
)
SELECT
    level2,
    count(*) AS articles,
    count(*) FILTER (NOT matched) AS unmatched,
    count(*) - count(eccn) AS missing_eccn,
    count(*) - count(commodity) AS missing_commodity,
    first(eccn ORDER BY eccn_votes DESC, eccn) AS fill_eccn,
    first(commodity ORDER BY commodity_votes DESC, commodity) AS fill_commodity
FROM voted
GROUP BY level2
