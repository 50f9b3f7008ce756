-- uses: history_rows
SELECT *, round_even(volumeprice * 100, 0) / 100 AS price
FROM history_rows
WHERE qtyamount = 1 AND volumeprice IS DISTINCT FROM 0
QUALIFY row_number() OVER (PARTITION BY delivery_id, partnum ORDER BY src_row) = 1
