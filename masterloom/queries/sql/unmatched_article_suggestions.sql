-- uses: articles
SELECT
    a.partnum,
    count(DISTINCT i.item_number) AS candidate_numbers,
    first(i.item_number ORDER BY i.src_row) AS item_number,
    first(i.eccn ORDER BY i.src_row) AS eccn,
    first(i.commodity ORDER BY i.src_row) AS commodity
FROM articles a
LEFT JOIN item_master i
    ON nullif(upper(regexp_replace(a.partnum, '[^A-Za-z0-9]', '', 'g')), '')
        = upper(regexp_replace(i.item_number, '[^A-Za-z0-9]', '', 'g'))
WHERE a.partnum IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM item_master WHERE item_number = a.partnum)
GROUP BY a.partnum
