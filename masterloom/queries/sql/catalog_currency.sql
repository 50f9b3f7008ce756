SELECT CASE
    WHEN bool_or(curr = 'Dollar') THEN 'USD'
    WHEN bool_or(curr = 'Euro') THEN 'EUR'
    WHEN bool_or(curr = 'GBPound') THEN 'GBP'
    ELSE 'SEK'
END AS code
FROM price_catalog
