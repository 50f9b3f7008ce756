-- Reads the tables captures and changes.
WITH effective AS (
    SELECT list_name, pattern, action, changed_at AS valid_from
    FROM (SELECT DISTINCT * FROM changes)
    QUALIFY action <> lag(action, 1, 'remove')
        OVER (PARTITION BY list_name, pattern ORDER BY changed_at)
),
intervals AS (
    SELECT
        *,
        lead(valid_from) OVER (PARTITION BY list_name, pattern ORDER BY valid_from) AS valid_to,
        split_part(pattern, '/', 1) AS domain,
        regexp_extract(pattern, '/.*') AS prefix
    FROM effective
),
located AS (
    SELECT
        row_number() OVER () AS row_no, page_id, url, fetched_at,
        lower(regexp_extract(url, '://([^/?#:]+)', 1)) AS host,
        regexp_extract(url, '://[^/?#]+([^?#]*)', 1) AS path
    FROM captures
)
SELECT
    page_id, url, fetched_at, coalesce(action = 'block', false) AS blocked,
    pattern, list_name, action, valid_from, valid_to
FROM located LEFT JOIN intervals
    ON action <> 'remove' AND ends_with('.' || host, '.' || domain)
    AND starts_with(path || '/', prefix || '/')
    AND valid_from <= fetched_at AND fetched_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY length(prefix) DESC, length(domain) DESC, action DESC, list_name
) = 1
