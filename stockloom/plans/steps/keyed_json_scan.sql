WITH objects AS MATERIALIZED (
    SELECT file_id, body FROM site_json_files WHERE if(json_valid(body), json_type(body), '') = 'OBJECT'
), pairs AS (
    SELECT file_id, @code(pair.key) AS sku, pair.value ->> '$' AS written
    FROM objects, json_each(body) pair
    QUALIFY row_number() OVER (PARTITION BY file_id, sku ORDER BY pair.id DESC) = 1
)
SELECT file_id, sku, trunc(@number(written))::BIGINT AS stock
FROM pairs WHERE sku IS NOT NULL AND stock IS NOT NULL
