-- Each company's fact sheet.
-- uses: latest_panel, earliest_panel, company_names
SELECT symbol, coalesce(name, symbol) AS name, year AS latest_year,
       roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin, revenue_growth,
       current_assets - current_liabilities AS working_capital,
       total_debt / nullif(equity, 0) AS debt_to_equity,
       (net_income - first_income) / nullif(abs(first_income), 0) AS profit_growth,
       revenue, gross_profit, net_income, total_assets, total_debt, equity
FROM latest_panel
JOIN (SELECT symbol, net_income AS first_income FROM earliest_panel) USING (symbol)
LEFT JOIN company_names USING (symbol)
