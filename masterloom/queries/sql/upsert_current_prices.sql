-- uses: version_articles
SELECT
    currency, partnum, price, ptitle, level2,
    min(period) OVER (PARTITION BY currency, partnum) AS first_period,
    period AS last_period,
    next_period IS NULL AS listed
FROM version_articles
QUALIFY row_number() OVER (PARTITION BY currency, partnum ORDER BY period DESC) = 1
