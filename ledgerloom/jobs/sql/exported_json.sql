-- The numbers in each company's two JSON documents.
-- uses: latest_snapshot, display_panel
SELECT symbol, 'metrics' AS kind, field, 1 AS position, NULL::VARCHAR AS year, value
FROM latest_snapshot UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE (symbol, year, period))))
UNION ALL
SELECT symbol, 'trends', field, (row_number() OVER (PARTITION BY symbol, field ORDER BY year))::INTEGER,
       year::VARCHAR, value
FROM display_panel UNPIVOT (value FOR field IN (revenue, net_income, roa, roe, debt_ratio, current_ratio))
