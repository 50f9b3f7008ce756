-- uses: audit_worklist
SELECT
    count(*) AS checked,
    count(*) FILTER (status <> 'match') AS failed,
    first(partnum ORDER BY draw) FILTER (status <> 'match') AS first_failure,
    bool_and(status = 'match') AS passed
FROM audit_worklist
