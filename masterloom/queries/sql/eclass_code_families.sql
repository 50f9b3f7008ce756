-- uses: eclass_usage, crosswalk_targets
WITH RECURSIVE related (v5_1, other) AS (
    SELECT v5_1, v5_1 FROM load_crosswalk
    UNION
    SELECT r.v5_1, b.v5_1
    FROM related r
    JOIN crosswalk_targets a ON a.v5_1 = r.other
    JOIN crosswalk_targets b USING (target_version, target_code)
)
SELECT
    r.v5_1, min(other) AS family_code, count(*) AS family_codes,
    sum(u.articles)::BIGINT AS family_articles
FROM related r JOIN eclass_usage u ON u.v5_1 = r.other
GROUP BY r.v5_1
