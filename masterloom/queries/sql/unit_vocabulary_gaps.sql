-- uses: article_units
WITH needed AS (
    SELECT unnest((SELECT list(DISTINCT buyer) FROM buyer_unit_names)) AS buyer, *
    FROM (
        SELECT partnum, order_unit AS unit_code FROM article_units
        UNION SELECT partnum, content_unit FROM article_units
    )
)
SELECT buyer, unit_code, count(*) AS articles
FROM needed LEFT JOIN buyer_unit_names USING (buyer, unit_code)
WHERE unit_code IS NOT NULL AND unit_name IS NULL
GROUP BY buyer, unit_code
