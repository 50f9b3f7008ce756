WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM (SELECT row_no, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM texts)),
windows AS (
    SELECT item_id, phrase FROM ahead WHERE is_item AND (start = 0 OR len(phrase) = 10)),
stretches AS (
    SELECT row_no, start, phrase[:width] AS phrase
    FROM ahead, (SELECT DISTINCT len(phrase) AS width FROM windows)
    WHERE NOT is_item),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT row_no, item_id, unnest(range(start, start + len(phrase))) AS place
        FROM stretches JOIN windows USING (phrase))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
