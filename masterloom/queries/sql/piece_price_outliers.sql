-- uses: article_units
WITH pieces AS (
    SELECT a.partnum, level2, level3, price / pack_quantity AS piece_price
    FROM articles a JOIN article_units u ON a.partnum IS NOT DISTINCT FROM u.partnum
    WHERE price > 0 AND isfinite(price) AND pack_quantity >= 1
), medians AS (
    SELECT
        level2, level3,
        list(piece_price ORDER BY piece_price)[(count(*) + 1) // 2] AS median_piece_price
    FROM pieces
    GROUP BY level2, level3
)
SELECT p.*, median_piece_price
FROM pieces p
JOIN medians m
    ON p.level2 IS NOT DISTINCT FROM m.level2 AND p.level3 IS NOT DISTINCT FROM m.level3
WHERE piece_price / median_piece_price > 20 OR piece_price / median_piece_price < 0.05
