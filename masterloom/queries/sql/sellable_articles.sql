-- uses: articles
SELECT
    partnum, src_row, price, ptitle, productimage, pagelink, units, level2, level3, level4,
    productweight, unspsccode, eclass, keywords
FROM articles
