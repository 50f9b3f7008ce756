-- uses: articles, article_descriptions
WITH parsed AS (
    SELECT
        a.partnum,
        upper(replace(units, 'ß', 'SS')) AS unit,
        CASE unit WHEN 'EACH' THEN 'C62' WHEN 'METER' THEN 'MTR' ELSE unit END AS order_unit,
        regexp_matches(description_long, '(?i)\bpair\b') AS is_pair,
        regexp_extract(description_long, '(?i)\bpack(?:age)?\s+of\s+(\d+)\b', 1) AS pack_of_n,
        regexp_extract(description_long, '(?i)\b(\d+)\s*pack(?:et|age)?s?\b', 1) AS n_pack
    FROM articles a JOIN article_descriptions d ON a.partnum IS NOT DISTINCT FROM d.partnum
)
SELECT
    partnum, order_unit,
    CASE order_unit WHEN 'C62' THEN 'PCE' ELSE order_unit END AS unit_alias,
    CASE WHEN is_pair THEN 'PR' WHEN pack_of_n || n_pack <> '' THEN 'PK' ELSE order_unit END
        AS content_unit,
    coalesce(try_cast(pack_of_n AS INT), try_cast(n_pack AS INT), 1) AS pack_quantity
FROM parsed
