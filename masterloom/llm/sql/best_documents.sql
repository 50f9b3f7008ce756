WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT DISTINCT NULL, NULL, item_id, text FROM benchmark
),
counted AS (
    SELECT row_no, doc_id, item_id, term, count(*) AS tf
    FROM (
        SELECT *, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
corpus AS (
    SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM counted WHERE row_no > 0
),
postings AS (
    SELECT
        row_no, doc_id, term, tf,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
        100 - 75 + 75 * sum(tf) OVER (PARTITION BY row_no) * n_docs // n_terms AS m
    FROM counted, corpus
    WHERE row_no > 0
),
scored AS (
    SELECT
        i.item_id, p.doc_id,
        sum(i.tf * w * (1000000000 * p.tf // (1000 * p.tf + 8 * m)))::BIGINT AS score
    FROM counted i JOIN postings p USING (term)
    WHERE i.row_no IS NULL
    GROUP BY i.item_id, p.row_no, p.doc_id
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INTEGER AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
