WITH codes AS (
    SELECT
        *,
        first(code) OVER (PARTITION BY item_number, code_kind ORDER BY src_row) AS kept_code,
        count(*) OVER (PARTITION BY item_number, code_kind) AS item_rows,
        count(*) OVER (PARTITION BY item_number, code_kind, code) AS code_rows
    FROM (
        SELECT
            item_number, src_row,
            unnest(['eccn', 'commodity']) AS code_kind, unnest([eccn, commodity]) AS code
        FROM item_master WHERE item_number IS NOT NULL
    )
)
SELECT
    item_number, code_kind, kept_code, item_rows,
    count(*) AS disagreeing_rows, count(DISTINCT code) AS other_codes,
    first(code ORDER BY code_rows DESC, code) AS top_other_code
FROM codes
WHERE code IS NOT NULL AND code IS DISTINCT FROM kept_code
GROUP BY 1, 2, 3, 4
