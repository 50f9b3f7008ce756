-- uses: articles, crosswalk_targets
WITH needed AS (
    SELECT *, unnest(['v6_0', 'v6_2', 'v7_0', 'v7_1', 'v10_0_1', 'v10_1']) AS target_version
    FROM (
        SELECT eclass, count(*) AS articles, first(partnum ORDER BY src_row) AS first_partnum
        FROM articles WHERE eclass IS NOT NULL GROUP BY eclass
    )
)
SELECT
    eclass, n.target_version, if(t.v5_1 IS NULL, 'unknown_code', 'no_target') AS reason,
    articles, first_partnum
FROM needed n
LEFT JOIN crosswalk_targets t ON t.v5_1 = n.eclass AND t.target_version = n.target_version
WHERE t.target_code IS NULL
