-- uses: articles
SELECT
    partnum, match_key, price,
    count(*) OVER (PARTITION BY match_key) AS spellings,
    first(partnum) OVER alike AS first_partnum,
    price IS DISTINCT FROM first(price) OVER alike AS price_differs
FROM (SELECT *, upper(regexp_replace(partnum, '[^A-Za-z0-9]', '', 'g')) AS match_key FROM articles)
WHERE match_key <> ''
WINDOW alike AS (PARTITION BY match_key ORDER BY src_row)
QUALIFY spellings > 1
