-- uses: version_articles
SELECT
    currency, partnum, min(period) AS valid_from,
    first(next_period ORDER BY period DESC) AS valid_to,
    price, count(*) AS versions
FROM (
    SELECT
        *,
        version_no - row_number() OVER (PARTITION BY currency, partnum, price ORDER BY period)
            AS spell
    FROM version_articles
)
GROUP BY currency, partnum, price, spell
