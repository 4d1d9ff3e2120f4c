SELECT report_ts, pos, raw.sku AS raw_sku, raw.warehouse AS raw_warehouse, raw.total AS raw_total,
       raw.reserved AS raw_reserved, raw.available AS raw_available,
       list_filter([
           if(t.sku IS NULL, 'no_code', NULL),
           if(t.warehouse IS NULL, 'no_warehouse', NULL),
           if(t.sku IS NOT NULL AND t.warehouse IS NOT NULL
              AND pos > min(pos) OVER (PARTITION BY report_ts, t.sku, t.warehouse), 'repeat', NULL),
           if(t.total IS NULL, 'junk_total', NULL),
           if(t.reserved IS NULL, 'junk_reserved', NULL),
           if(t.available IS NULL, 'junk_available', NULL)
       ], lambda problem: problem IS NOT NULL) AS problems
FROM (SELECT DISTINCT * FROM stock_rows) raw
JOIN typed_rows t USING (report_ts, pos)
QUALIFY len(problems) > 0
