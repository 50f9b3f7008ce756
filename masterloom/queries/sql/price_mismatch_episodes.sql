-- uses: judged_readings
WITH linked AS (
    SELECT
        *,
        wrong AND NOT lag(wrong, 1, false) OVER timeline AS starts,
        lead(observed_at) OVER timeline AS next_at
    FROM judged_readings
    WHERE wrong IS NOT NULL
    WINDOW timeline AS (PARTITION BY partnum ORDER BY observed_at, reading_id)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (starts) OVER (PARTITION BY partnum ORDER BY observed_at, reading_id)
            AS episode
    FROM linked
    WHERE wrong
)
SELECT
    partnum, episode, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
    count(*) AS readings,
    last(next_at ORDER BY observed_at, reading_id) AS resolved_at
FROM numbered
GROUP BY partnum, episode
