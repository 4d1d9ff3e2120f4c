SELECT source, pos, sku AS entry FROM catalog_rows
UNION ALL
SELECT 'lines', min(pos), lines.line
FROM lines JOIN report_lines raw ON @strip(raw.line) = lines.line GROUP BY lines.line
