WITH objects AS MATERIALIZED (
    SELECT site_id, body FROM site_json_files
    WHERE file_name = 'previous_stock.json' AND if(json_valid(body), json_type(body), '') = 'OBJECT'
), pairs AS (
    SELECT site_id, @code(pair.key) AS sku, pair.value ->> '$' AS written
    FROM objects, json_each(body) pair
    QUALIFY row_number() OVER (PARTITION BY site_id, sku ORDER BY pair.id DESC) = 1
)
SELECT site_id, sku, trunc(@number(written))::BIGINT AS stock
FROM pairs WHERE sku IS NOT NULL AND stock IS NOT NULL
