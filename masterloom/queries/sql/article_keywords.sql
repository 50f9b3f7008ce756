-- uses: articles, fill_catalog_gaps
WITH first_rows AS (
    SELECT c.partnum, c.level2, f.level3
    FROM price_catalog c JOIN fill_catalog_gaps f USING (src_row)
    QUALIFY row_number() OVER (PARTITION BY c.partnum ORDER BY src_row) = 1
)
SELECT
    a.partnum,
    substring(replace(concat_ws(', ', f.level2, f.level3), '&amp;', '&'), 1, 50) AS keyword
FROM articles a JOIN first_rows f ON a.partnum IS NOT DISTINCT FROM f.partnum
