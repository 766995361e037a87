-- Yearly growth of revenue and of net income.
-- uses: level_cells
SELECT symbol, year,
       max(growth) FILTER (metric = 'revenue') AS revenue_growth,
       max(growth) FILTER (metric = 'net_income') AS profit_growth
FROM level_cells GROUP BY ALL
