-- uses: publish_master_versions
SELECT * FROM publish_master_versions
