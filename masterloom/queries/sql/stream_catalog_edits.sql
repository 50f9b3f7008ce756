-- uses: merge_catalog_edits
SELECT partnum, src_row, round_even(volumeprice * 100, 0) / 100 AS price, ptitle, level2
FROM merge_catalog_edits
WHERE qtyamount = 1 AND volumeprice IS DISTINCT FROM 0
QUALIFY row_number() OVER (PARTITION BY partnum ORDER BY src_row) = 1
