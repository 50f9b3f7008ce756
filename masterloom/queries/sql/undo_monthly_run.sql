-- uses: catalog_before_and_after AS catalogs
WITH sold AS (
    FROM catalogs
    WHERE qtyamount = 1 AND volumeprice IS DISTINCT FROM 0
    QUALIFY row_number() OVER (PARTITION BY catalog_id, partnum ORDER BY src_row) = 1
),
runs AS (
    SELECT
        made_in, undone_in, run_date, catalog_id,
        strftime(run_date, '%Y-%m') AS period,
        CASE
            WHEN bool_or(curr = 'Dollar') THEN 'USD'
            WHEN bool_or(curr = 'Euro') THEN 'EUR'
            WHEN bool_or(curr = 'GBPound') THEN 'GBP'
            ELSE 'SEK'
        END AS currency
    FROM (
        VALUES
            (1, NULL, DATE '2025-07-01', 'old'),
            (2, 4, DATE '2025-07-31', 'new'),
            (3, 5, DATE '2025-08-01', 'new')
    ) planned (made_in, undone_in, run_date, catalog_id)
    LEFT JOIN catalogs USING (catalog_id)
    GROUP BY made_in, undone_in, run_date, catalog_id
),
stages AS (
    SELECT
        stage_no::INTEGER AS stage_no, own.period, own.currency, standing.catalog_id,
        CASE
            WHEN stage_no = own.made_in THEN 'CREATED'
            WHEN standing.run_date IS NULL THEN 'REMOVED'
            ELSE 'RESTORED'
        END AS action,
        standing.run_date AS published_run_date
    FROM range(1, 6) numbers (stage_no)
    JOIN runs own ON stage_no IN (own.made_in, own.undone_in)
    LEFT JOIN runs standing
        ON (standing.period, standing.currency) = (own.period, own.currency)
        AND standing.made_in <= stage_no AND coalesce(standing.undone_in > stage_no, true)
    QUALIFY row_number() OVER (PARTITION BY stage_no ORDER BY standing.run_date DESC) = 1
)
SELECT
    stage_no, period, currency, action, published_run_date,
    count(src_row) AS articles,
    count(volumeprice) AS priced_articles,
    count(DISTINCT [level2]) FILTER (src_row IS NOT NULL) AS catalog_groups
FROM stages LEFT JOIN sold USING (catalog_id)
GROUP BY ALL
