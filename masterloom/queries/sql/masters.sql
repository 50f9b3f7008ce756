-- uses: load_crosswalk
-- One master per catalog_id of the table catalogs, with codes from the table items. A file that
-- uses this one names those two tables before it.
WITH voted AS (
    SELECT
        *,
        count(level3) OVER (PARTITION BY catalog_id, level3) AS level3_votes,
        count(unspsccode) OVER (PARTITION BY catalog_id, unspsccode) AS unspsc_votes,
        min(src_row) OVER (PARTITION BY catalog_id, level2) AS category_start
    FROM catalogs
), filled AS (
    SELECT
        *,
        coalesce(level3, first(level3) OVER (
            PARTITION BY catalog_id ORDER BY level3_votes DESC, level3
        )) AS subcategory,
        coalesce(unspsccode, first(unspsccode) OVER (
            PARTITION BY catalog_id ORDER BY unspsc_votes DESC, unspsccode
        )) AS unspsc,
        200 + dense_rank() OVER (PARTITION BY catalog_id ORDER BY category_start) AS group_id
    FROM voted
), worded AS (
    SELECT *, first(concat_ws(', ', level2, subcategory)) OVER (
        PARTITION BY catalog_id, partnum ORDER BY src_row
    ) AS categories
    FROM filled
), sellable AS (
    SELECT * FROM worded
    WHERE qtyamount = 1 AND volumeprice IS DISTINCT FROM 0
    QUALIFY row_number() OVER (PARTITION BY catalog_id, partnum ORDER BY src_row) = 1
), coded AS (
    SELECT
        s.*, eccn, commodity,
        count(eccn) OVER (PARTITION BY catalog_id, level2, eccn) AS eccn_votes,
        count(commodity) OVER (PARTITION BY catalog_id, level2, commodity) AS commodity_votes,
        regexp_replace(ptitle, '<sup[^>]*>|</sup>/?|&reg;', ' ', 'g') AS unmarked,
        trim(regexp_replace(unmarked, '[\s\v\x{A0}]+', ' ', 'g'), ' ') AS title,
        regexp_extract(title, '(?i)\bpack(?:age)?\s+of\s+(\d+)\b', 1) AS pack_of_n,
        regexp_extract(title, '(?i)\b(\d+)\s*pack(?:et|age)?s?\b', 1) AS n_pack,
        upper(replace(units, 'ß', 'SS')) AS unit,
        CASE unit WHEN 'EACH' THEN 'C62' WHEN 'METER' THEN 'MTR' ELSE unit END AS order_unit,
        regexp_replace(
            replace(productimage, '/small/', '/large/'), '([-_])sm(\.[A-Za-z0-9]+)$', '\1lrg\2'
        ) AS large_url
    FROM sellable s
    LEFT JOIN (
        SELECT * FROM items
        QUALIFY row_number() OVER (PARTITION BY item_number ORDER BY src_row) = 1
    ) i ON s.partnum IS NOT DISTINCT FROM i.item_number
)
SELECT
    catalog_id, unspsc, partnum AS supplier_aid,
    round_even(volumeprice * 100, 0) / 100 AS price,
    order_unit,
    CASE
        WHEN regexp_matches(title, '(?i)\bpair\b') THEN 'PR'
        WHEN pack_of_n || n_pack <> '' THEN 'PK'
        ELSE order_unit
    END AS content_unit,
    CASE order_unit WHEN 'C62' THEN 'PCE' ELSE order_unit END AS unit_alias,
    coalesce(try_cast(pack_of_n AS INT), try_cast(n_pack AS INT), 1) AS pack_quantity,
    substring(title, 1, 80) AS description_short,
    title AS description_long,
    group_id AS catalog_group_id,
    substring(replace(categories, '&amp;', '&'), 1, 50) AS keyword,
    replace(productimage, 'http://www.shop.example/images/small/', '') AS image_small,
    replace(large_url, 'http://www.shop.example/images/large/', '') AS image_large,
    large_url AS image_large_url,
    pagelink AS page_url,
    coalesce(eccn, first(eccn) OVER (
        PARTITION BY catalog_id, level2 ORDER BY eccn_votes DESC, eccn
    )) AS eccn_fvalue,
    coalesce(commodity, first(commodity) OVER (
        PARTITION BY catalog_id, level2 ORDER BY commodity_votes DESC, commodity
    )) AS commodity_fvalue,
    eclass AS eclass_5_1_fvalue, v6_0 AS eclass_6_0_fvalue, v6_2 AS eclass_6_2_fvalue,
    v7_0 AS eclass_7_0_fvalue, v7_1 AS eclass_7_1_fvalue, v10_0_1 AS eclass_10_0_1_fvalue,
    v10_1 AS eclass_10_1_fvalue
FROM coded LEFT JOIN load_crosswalk ON eclass = v5_1
