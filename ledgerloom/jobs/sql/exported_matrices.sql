-- The records of each company's matrix document.
-- uses: statement_panel
WITH records AS (
    SELECT symbol, ',' || string_agg(year, ',' ORDER BY year) AS header, metric, list(value ORDER BY year) AS cells,
           list_position(
               ['roa', 'roe', 'debt_ratio', 'current_ratio', 'gross_margin', 'net_profit_margin', 'revenue_growth'],
               metric
           ) AS ratio_no
    FROM statement_panel UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (symbol, year))))
    GROUP BY symbol, metric
)
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY ratio_no NULLS FIRST, metric))::INTEGER AS record_no,
       header, metric, cells
FROM records
