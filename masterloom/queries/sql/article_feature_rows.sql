-- uses: fill_trade_codes, translate_eclass
SELECT
    t.partnum,
    unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS feature_no,
    unnest([
        'Export Classification Number (ECCN)', 'Commodity Code', 'ECLASS-5.1', 'ECLASS-6.0',
        'ECLASS-6.2', 'ECLASS-7.0', 'ECLASS-7.1', 'ECLASS-10.0.1', 'ECLASS-10.1'
    ]) AS fname,
    unnest([eccn, commodity, v5_1, v6_0, v6_2, v7_0, v7_1, v10_0_1, v10_1]) AS fvalue
FROM fill_trade_codes t JOIN translate_eclass e ON t.partnum IS NOT DISTINCT FROM e.partnum
