WITH objects AS MATERIALIZED (
    SELECT site_id, TRY_CAST(file_name[16:25] AS DATE) AS snapshot_date, body
    FROM site_json_files
    WHERE regexp_full_match(file_name, 'stock_snapshot_\d{4}-\d\d-\d\d\.json')
      AND snapshot_date IS NOT NULL
      AND if(json_valid(body), json_type(body), '') = 'OBJECT'
), pairs AS (
    SELECT site_id, snapshot_date, pair.id, @code(pair.key) AS sku, pair.value ->> '$' AS written
    FROM objects, json_each(body) pair
    QUALIFY row_number() OVER (PARTITION BY site_id, snapshot_date, sku ORDER BY pair.id DESC) = 1
)
SELECT site_id, snapshot_date, sku, trunc(@number(written))::BIGINT AS stock
FROM pairs WHERE sku IS NOT NULL AND stock IS NOT NULL
