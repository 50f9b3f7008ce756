SELECT *
FROM item_master
QUALIFY row_number() OVER (PARTITION BY item_number ORDER BY src_row) = 1
