-- uses: build_master
SELECT
    unspsc, supplier_aid, price, order_unit, content_unit, unit_alias, pack_quantity,
    1 AS quantity_min, 1 AS price_quantity, description_short, description_long, catalog_group_id,
    'Example Works' AS manufacturer_name, supplier_aid AS manufacturer_aid, 2 AS delivery_time,
    keyword, image_small, image_large, image_large_url,
    'normal' AS image_purpose, 'Thumbnail' AS image_descr, 'image/jpeg' AS image_type,
    page_url, 'detail' AS page_purpose, 'url' AS page_type, 'Web URL' AS page_descr,
    'Export Classification Number (ECCN)' AS eccn_system, eccn_fvalue AS eccn_group_id,
    eccn_system AS eccn_fname, eccn_fvalue,
    'Commodity Code' AS commodity_system, commodity_fvalue AS commodity_group_id,
    commodity_system AS commodity_fname, commodity_fvalue,
    'ECLASS-5.1' AS eclass_5_1_system, eclass_5_1_fvalue AS eclass_5_1_group_id,
    eclass_5_1_system AS eclass_5_1_fname, eclass_5_1_fvalue,
    'ECLASS-6.0' AS eclass_6_0_system, eclass_6_0_fvalue AS eclass_6_0_group_id,
    eclass_6_0_system AS eclass_6_0_fname, eclass_6_0_fvalue,
    'ECLASS-6.2' AS eclass_6_2_system, eclass_6_2_fvalue AS eclass_6_2_group_id,
    eclass_6_2_system AS eclass_6_2_fname, eclass_6_2_fvalue,
    'ECLASS-7.0' AS eclass_7_0_system, eclass_7_0_fvalue AS eclass_7_0_group_id,
    eclass_7_0_system AS eclass_7_0_fname, eclass_7_0_fvalue,
    'ECLASS-7.1' AS eclass_7_1_system, eclass_7_1_fvalue AS eclass_7_1_group_id,
    eclass_7_1_system AS eclass_7_1_fname, eclass_7_1_fvalue,
    'ECLASS-10.0.1' AS eclass_10_0_1_system, eclass_10_0_1_fvalue AS eclass_10_0_1_group_id,
    eclass_10_0_1_system AS eclass_10_0_1_fname, eclass_10_0_1_fvalue,
    'ECLASS-10.1' AS eclass_10_1_system, eclass_10_1_fvalue AS eclass_10_1_group_id,
    eclass_10_1_system AS eclass_10_1_fname, eclass_10_1_fvalue
FROM build_master
