-- uses: reconcile_all_prices
WITH evidence AS (
    SELECT
        r.partnum, r.price, r.observed_price,
        round_even(r.price * 100, 0) AS ours,
        round_even(r.observed_price * 100, 0) AS theirs,
        min(c.src_row) FILTER (c.qtyamount = 1) AS duplicate_row,
        min(c.src_row) FILTER (c.qtyamount > 1) AS bulk_row
    FROM reconcile_all_prices r
    LEFT JOIN catalog_rows c
        ON c.partnum = r.partnum
        AND round_even(c.volumeprice * 100, 0) = round_even(r.observed_price * 100, 0)
    WHERE r.status = 'mismatch'
    GROUP BY 1, 2, 3
)
SELECT
    partnum, price, observed_price,
    CASE
        WHEN duplicate_row IS NOT NULL THEN 'duplicate_row'
        WHEN bulk_row IS NOT NULL THEN 'bulk_tier'
        WHEN ours IN (theirs * 10, theirs * 100) OR theirs IN (ours * 10, ours * 100)
            THEN 'decimal_shift'
        ELSE 'unexplained'
    END AS cause,
    coalesce(duplicate_row, bulk_row) AS evidence_src_row
FROM evidence
