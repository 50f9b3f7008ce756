-- uses: article_links
WITH RECURSIVE labelled (src_row, family_id) USING KEY (src_row) AS (
    SELECT src_row, src_row FROM articles
    UNION ALL
    SELECT l.src_row, min(hubs.family_id)
    FROM (
        SELECT hub, min(family_id) AS family_id
        FROM labelled JOIN article_links USING (src_row) GROUP BY hub
    ) hubs
    JOIN article_links l USING (hub)
    JOIN recurring.labelled held ON held.src_row = l.src_row AND hubs.family_id < held.family_id
    GROUP BY l.src_row
)
SELECT partnum, family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM articles JOIN labelled USING (src_row)
