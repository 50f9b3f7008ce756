-- uses: version_articles, readings
WITH latest AS (
    SELECT strftime(observed_at, '%Y-%m') AS period, currency, partnum, shop_price
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY period, currency, partnum ORDER BY observed_at DESC, reading_id DESC
    ) = 1
),
checks AS (
    SELECT
        delivery_id, partnum, price = shop_price AS agrees,
        row_number() OVER (
            PARTITION BY delivery_id ORDER BY md5(concat_ws(':', '42', partnum)), partnum
        ) AS draw,
        draw <= count(*) OVER (PARTITION BY delivery_id) // 1000 AS drawn
    FROM version_articles LEFT JOIN latest USING (period, currency, partnum)
)
SELECT
    period, currency, delivery_id,
    count(draw) AS articles,
    count(*) FILTER (agrees) AS matches,
    count(*) FILTER (NOT agrees) AS mismatches,
    count(draw) - count(agrees) AS missing,
    count(*) FILTER (drawn) AS checked,
    count(*) FILTER (drawn AND agrees IS NOT true) AS failed,
    first(partnum ORDER BY draw) FILTER (drawn AND agrees IS NOT true) AS first_failure,
    bool_and(agrees IS true) FILTER (drawn) AS passed
FROM versions LEFT JOIN checks USING (delivery_id)
GROUP BY period, currency, delivery_id
