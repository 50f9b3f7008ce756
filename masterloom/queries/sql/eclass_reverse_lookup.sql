-- uses: eclass_usage, crosswalk_targets
SELECT
    target_version, target_code, count(*) AS source_codes, sum(u.articles)::BIGINT AS articles,
    first(v5_1 ORDER BY u.articles DESC, v5_1) AS likely_v5_1
FROM crosswalk_targets JOIN eclass_usage u USING (v5_1)
WHERE target_code IS NOT NULL
GROUP BY target_version, target_code
