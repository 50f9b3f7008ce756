-- uses: judged_readings
SELECT
    observed_at::DATE AS audit_date,
    count(*) AS readings,
    count(*) FILTER (NOT listed) AS not_listed,
    count(*) FILTER (listed AND wrong IS NULL) AS missing,
    count(*) FILTER (NOT wrong) AS matches,
    count(*) FILTER (wrong) AS mismatches
FROM judged_readings
GROUP BY 1
