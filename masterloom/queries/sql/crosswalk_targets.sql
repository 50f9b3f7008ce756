-- uses: load_crosswalk
SELECT
    v5_1,
    unnest(['v6_0', 'v6_2', 'v7_0', 'v7_1', 'v10_0_1', 'v10_1']) AS target_version,
    unnest([v6_0, v6_2, v7_0, v7_1, v10_0_1, v10_1]) AS target_code
FROM load_crosswalk
