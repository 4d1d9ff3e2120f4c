SELECT sku, stock, outflow, span_days,
       CASE WHEN stock <= 0 THEN 0 WHEN outflow > 0 THEN stock::DOUBLE * span_days / outflow END
           AS cover_days
FROM (FROM points WHERE snapshot_date = (SELECT max(snapshot_date) FROM points))
JOIN (
    SELECT sku, coalesce(sum(-move) FILTER (move < 0), 0)::BIGINT AS outflow,
           (max(snapshot_date) - min(snapshot_date))::INTEGER AS span_days
    FROM moves GROUP BY sku
) USING (sku)
