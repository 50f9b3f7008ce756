-- uses: article_units, article_keywords, article_media
-- uses: catalog_group_ids, fill_trade_codes, translate_eclass
SELECT
    f.unspsccode AS unspsc, a.partnum AS supplier_aid, a.price,
    order_unit, content_unit, unit_alias, pack_quantity, description_short, description_long,
    catalog_group_id, keyword, image_small, image_large, image_large_url, page_url,
    eccn AS eccn_fvalue, commodity AS commodity_fvalue,
    v5_1 AS eclass_5_1_fvalue, v6_0 AS eclass_6_0_fvalue, v6_2 AS eclass_6_2_fvalue,
    v7_0 AS eclass_7_0_fvalue, v7_1 AS eclass_7_1_fvalue, v10_0_1 AS eclass_10_0_1_fvalue,
    v10_1 AS eclass_10_1_fvalue
FROM articles a
JOIN fill_catalog_gaps f ON a.src_row = f.src_row
JOIN catalog_group_ids g ON a.level2 IS NOT DISTINCT FROM g.level2
JOIN article_units u ON a.partnum IS NOT DISTINCT FROM u.partnum
JOIN article_descriptions d ON a.partnum IS NOT DISTINCT FROM d.partnum
JOIN article_keywords k ON a.partnum IS NOT DISTINCT FROM k.partnum
JOIN article_media m ON a.partnum IS NOT DISTINCT FROM m.partnum
JOIN fill_trade_codes t ON a.partnum IS NOT DISTINCT FROM t.partnum
JOIN translate_eclass e ON a.partnum IS NOT DISTINCT FROM e.partnum
