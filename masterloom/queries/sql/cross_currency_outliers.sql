-- uses: version_articles
WITH pairs AS (
    SELECT
        a.period, a.currency, a.partnum, a.price, e.price AS eur_price, a.price / e.price AS ratio
    FROM version_articles a
    JOIN version_articles e ON e.period = a.period AND e.partnum = a.partnum
    WHERE a.currency <> 'EUR' AND e.currency = 'EUR'
        AND a.price > 0 AND e.price > 0 AND isfinite(a.price) AND isfinite(e.price)
), medians AS (
    SELECT period, currency, list(ratio ORDER BY ratio)[(count(*) + 1) // 2] AS usual_ratio
    FROM pairs
    GROUP BY period, currency
)
SELECT * FROM pairs JOIN medians USING (period, currency)
WHERE ratio / usual_ratio > 1.05 OR ratio / usual_ratio < 0.95
