SELECT
    v5_1, v6_0, v6_2, v7_0, v7_1, v10_0_1, v10_1,
    (6 - list_count(targets))::INT AS missing_targets,
    len([t FOR t IN targets IF NOT regexp_full_match(t, '[0-9]{8}')])::INT AS malformed_targets
FROM (SELECT *, [v6_0, v6_2, v7_0, v7_1, v10_0_1, v10_1] AS targets FROM eclass_crosswalk)
WHERE regexp_full_match(v5_1, '[0-9]{8}')
