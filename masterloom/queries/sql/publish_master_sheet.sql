-- uses: build_master
WITH cells AS (
    SELECT unnest(range(1, 63)) AS column_no, unnest([
        unspsc, supplier_aid, price::TEXT, order_unit, content_unit, unit_alias,
        pack_quantity::TEXT, '1', '1', description_short, description_long, catalog_group_id::TEXT,
        'Example Works', supplier_aid, '2', keyword, image_small, image_large, image_large_url,
        'normal', 'Thumbnail', 'image/jpeg', page_url, 'detail', 'url', 'Web URL',
        'Export Classification Number (ECCN)', eccn_fvalue,
        'Export Classification Number (ECCN)', eccn_fvalue,
        'Commodity Code', commodity_fvalue, 'Commodity Code', commodity_fvalue,
        'ECLASS-5.1', eclass_5_1_fvalue, 'ECLASS-5.1', eclass_5_1_fvalue,
        'ECLASS-6.0', eclass_6_0_fvalue, 'ECLASS-6.0', eclass_6_0_fvalue,
        'ECLASS-6.2', eclass_6_2_fvalue, 'ECLASS-6.2', eclass_6_2_fvalue,
        'ECLASS-7.0', eclass_7_0_fvalue, 'ECLASS-7.0', eclass_7_0_fvalue,
        'ECLASS-7.1', eclass_7_1_fvalue, 'ECLASS-7.1', eclass_7_1_fvalue,
        'ECLASS-10.0.1', eclass_10_0_1_fvalue, 'ECLASS-10.0.1', eclass_10_0_1_fvalue,
        'ECLASS-10.1', eclass_10_1_fvalue, 'ECLASS-10.1', eclass_10_1_fvalue
    ]) AS cell
    FROM build_master
), headers AS (
    -- The headers that customers' imports expect, in column order.
    SELECT unnest(range(1, 63)) AS column_no, unnest([
        'UNSPSCCODE', 'SUPPLIER_AID', 'PREIS', 'ORDER_UNIT', 'CONTENT_UNIT', 'Mengeneinheit',
        'Menge pro Verkaufseinheit/ NO_CU_PER_OU', 'QUANTITY_MIN', 'PRICE_QUANTITY',
        'DESCRIPTION_SHORT (80)', 'DESCRIPTION_LONG', 'CATALOG_GROUP_ID', 'MANUFACTURER_NAME',
        'MANUFACTURER_AID', 'DELIVERY_TIME', 'KEYWORD (max 50)', 'MIME_SOURCE1', 'MIME_SOURCE1_lrg',
        'MIME_SOURCE1_lrg_weblink', 'MIME_PURPOSE1', 'MIME_DESCR1', 'MIME_TYPE1', 'MIME_SOURCE2',
        'MIME_PURPOSE2', 'MIME_TYPE2', 'MIME_DESCR2'
    ] || flatten([
        [
            'Reference_feature_System_Name' || if(suffix = 'e5.1', '_', '') || suffix,
            'Reference feature group ID_' || suffix,
            'FNAME' || if(suffix = 'CommodityCode', '_', '') || suffix,
            'FVALUE' || if(suffix = 'CommodityCode', '_', '') || suffix
        ]
        FOR suffix IN [
            '(ECCN)', 'CommodityCode', 'e5.1', 'e6.0', 'e6.2', 'e7.0', 'e7.1', 'e10.0.1', 'e10.1'
        ]
    ])) AS header
)
SELECT
    column_no::INT AS column_no, header,
    count(nullif(cell, '')) AS filled_cells,
    if(header = 'PREIS', NULL, coalesce(sum(length(cell)), 0))::BIGINT AS total_chars
FROM headers LEFT JOIN cells USING (column_no)
GROUP BY column_no, header
