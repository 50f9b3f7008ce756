-- uses: coded_articles
WITH votes AS (
    SELECT code_kind, level2, code, count(*) AS n
    FROM (
        SELECT level2, unnest(['eccn', 'commodity']) AS code_kind, unnest([eccn, commodity]) AS code
        FROM coded_articles
    )
    WHERE code IS NOT NULL
    GROUP BY ALL
), guesses AS (
    SELECT *, (
        SELECT first(v.code ORDER BY v.n - (v.code = hidden.code)::INT DESC, v.code)
        FROM votes v
        WHERE v.code_kind = hidden.code_kind AND v.level2 IS NOT DISTINCT FROM hidden.level2
            AND v.n > (v.code = hidden.code)::INT
    ) AS guess
    FROM votes hidden
)
SELECT
    code_kind, level2,
    sum(n)::BIGINT AS known,
    sum(if(guess = code, n, 0))::BIGINT AS guessed_right,
    guessed_right / known AS accuracy
FROM guesses
GROUP BY code_kind, level2
