-- uses: versions, delivered_articles
SELECT * FROM versions JOIN delivered_articles USING (delivery_id)
