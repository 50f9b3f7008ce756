-- uses: build_master
SELECT * FROM (
    SELECT supplier_aid, unnest([
        if(coalesce(trim(supplier_aid, ' '), '') = '', 'no_article_number', NULL),
        if(price > 0, NULL, 'bad_price'),
        if(order_unit <> '', NULL, 'no_unit'),
        if(pack_quantity < 1, 'bad_pack', NULL),
        if(description_long <> '', NULL, 'no_description'),
        if(regexp_full_match(unspsc, '[0-9]{8}'), NULL, 'bad_unspsc'),
        if(regexp_full_match(commodity_fvalue, '[0-9]{8}'), NULL, 'bad_commodity'),
        if(eccn_fvalue <> '', NULL, 'no_eccn'),
        if(list_count([
            eclass_5_1_fvalue, eclass_6_0_fvalue, eclass_6_2_fvalue, eclass_7_0_fvalue,
            eclass_7_1_fvalue, eclass_10_0_1_fvalue, eclass_10_1_fvalue
        ]) < 7, 'incomplete_eclass', NULL),
        if(image_small <> '' AND NOT contains(image_small, '://'), NULL, 'bad_image')
    ]) AS check_name, catalog_group_id
    FROM build_master
)
WHERE check_name IS NOT NULL
