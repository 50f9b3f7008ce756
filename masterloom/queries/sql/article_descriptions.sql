-- uses: articles
SELECT partnum, substring(cleaned, 1, 80) AS description_short, cleaned AS description_long
FROM (
    SELECT
        partnum,
        regexp_replace(ptitle, '<sup[^>]*>|</sup>/?|&reg;', ' ', 'g') AS unmarked,
        trim(regexp_replace(unmarked, '[\s\v\x{A0}]+', ' ', 'g'), ' ') AS cleaned
    FROM articles
)
