-- uses: reconcile_all_prices
SELECT
    level2,
    count(*) AS checked,
    count(*) FILTER (status = 'mismatch') AS mismatched,
    count(*) FILTER (status = 'missing') AS missing,
    first(a.partnum ORDER BY src_row) FILTER (status <> 'match') AS first_failure,
    max(abs(r.price - observed_price)) FILTER (status = 'mismatch') AS largest_gap,
    bool_and(status = 'match') AS passed
FROM articles a JOIN reconcile_all_prices r ON a.partnum IS NOT DISTINCT FROM r.partnum
GROUP BY level2
