-- uses: catalog_before_and_after AS catalogs, first_items AS items, masters
WITH pairs AS (
    SELECT
        coalesce(n.supplier_aid, o.supplier_aid) AS supplier_aid,
        CASE
            WHEN o.catalog_id IS NULL THEN 'added'
            WHEN n.catalog_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(
            ',',
            if(o.unspsc IS DISTINCT FROM n.unspsc, 'unspsc', NULL),
            if(o.price IS DISTINCT FROM n.price, 'price', NULL),
            if(o.order_unit IS DISTINCT FROM n.order_unit, 'order_unit', NULL),
            if(o.content_unit IS DISTINCT FROM n.content_unit, 'content_unit', NULL),
            if(o.unit_alias IS DISTINCT FROM n.unit_alias, 'unit_alias', NULL),
            if(o.pack_quantity IS DISTINCT FROM n.pack_quantity, 'pack_quantity', NULL),
            if(o.description_short IS DISTINCT FROM n.description_short, 'description_short', NULL),
            if(o.description_long IS DISTINCT FROM n.description_long, 'description_long', NULL),
            if(o.catalog_group_id IS DISTINCT FROM n.catalog_group_id, 'catalog_group_id', NULL),
            if(o.keyword IS DISTINCT FROM n.keyword, 'keyword', NULL),
            if(o.image_small IS DISTINCT FROM n.image_small, 'image_small', NULL),
            if(o.image_large IS DISTINCT FROM n.image_large, 'image_large', NULL),
            if(o.image_large_url IS DISTINCT FROM n.image_large_url, 'image_large_url', NULL),
            if(o.page_url IS DISTINCT FROM n.page_url, 'page_url', NULL),
            if(o.eccn_fvalue IS DISTINCT FROM n.eccn_fvalue,
                'eccn_group_id,eccn_fvalue', NULL),
            if(o.commodity_fvalue IS DISTINCT FROM n.commodity_fvalue,
                'commodity_group_id,commodity_fvalue', NULL),
            if(o.eclass_5_1_fvalue IS DISTINCT FROM n.eclass_5_1_fvalue,
                'eclass_5_1_group_id,eclass_5_1_fvalue', NULL),
            if(o.eclass_6_0_fvalue IS DISTINCT FROM n.eclass_6_0_fvalue,
                'eclass_6_0_group_id,eclass_6_0_fvalue', NULL),
            if(o.eclass_6_2_fvalue IS DISTINCT FROM n.eclass_6_2_fvalue,
                'eclass_6_2_group_id,eclass_6_2_fvalue', NULL),
            if(o.eclass_7_0_fvalue IS DISTINCT FROM n.eclass_7_0_fvalue,
                'eclass_7_0_group_id,eclass_7_0_fvalue', NULL),
            if(o.eclass_7_1_fvalue IS DISTINCT FROM n.eclass_7_1_fvalue,
                'eclass_7_1_group_id,eclass_7_1_fvalue', NULL),
            if(o.eclass_10_0_1_fvalue IS DISTINCT FROM n.eclass_10_0_1_fvalue,
                'eclass_10_0_1_group_id,eclass_10_0_1_fvalue', NULL),
            if(o.eclass_10_1_fvalue IS DISTINCT FROM n.eclass_10_1_fvalue,
                'eclass_10_1_group_id,eclass_10_1_fvalue', NULL)
        ) END AS changed_columns,
        o.price AS old_price,
        n.price AS new_price
    FROM (SELECT * FROM masters WHERE catalog_id = 'old') o
    FULL JOIN (SELECT * FROM masters WHERE catalog_id = 'new') n
        ON o.supplier_aid IS NOT DISTINCT FROM n.supplier_aid
)
SELECT * FROM pairs WHERE changed_columns IS DISTINCT FROM ''
