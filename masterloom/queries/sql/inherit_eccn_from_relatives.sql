-- uses: coded_articles, article_links
WITH RECURSIVE reached (src_row, hops, donor) USING KEY (src_row) AS (
    SELECT src_row, 0, src_row FROM coded_articles WHERE eccn IS NOT NULL
    UNION ALL
    SELECT l.src_row, min(hops) + 1, min(donor)
    FROM (
        SELECT hub, min(hops) AS hops, min(donor) AS donor
        FROM reached JOIN article_links USING (src_row) GROUP BY hub
    )
    JOIN article_links l USING (hub)
    WHERE l.src_row NOT IN (SELECT src_row FROM recurring.reached)
    GROUP BY l.src_row
)
SELECT a.partnum, r.hops, r.donor AS donor_src_row, d.eccn AS proposed_eccn
FROM coded_articles a
LEFT JOIN reached r ON r.src_row = a.src_row
LEFT JOIN coded_articles d ON d.src_row = r.donor
WHERE a.eccn IS NULL
