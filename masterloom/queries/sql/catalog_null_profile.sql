-- uses: catalog_rows
UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (src_row))) FROM catalog_rows)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
