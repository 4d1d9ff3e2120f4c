SELECT sku, base_date, latest_date, trend,
       arg_max(stock, snapshot_date) FILTER (snapshot_date <= base_date) AS known_base,
       arg_max(stock, snapshot_date) AS known_latest,
       CASE WHEN known_latest > known_base THEN '📈 Aumento'
            WHEN known_latest < known_base THEN '📉 Disminución'
            WHEN known_latest = known_base THEN '↔️ Se Mantiene' END AS known_trend,
       trend IS DISTINCT FROM known_trend AS misleading
FROM (
    SELECT sku, trend, history[-7].snapshot_date AS base_date,
           history[-1].snapshot_date AS latest_date
    FROM trends WHERE len(history) >= 7
)
JOIN listed_history USING (sku)
GROUP BY sku, base_date, latest_date, trend
HAVING count(*) FILTER (snapshot_date IN (base_date, latest_date)) < 2
