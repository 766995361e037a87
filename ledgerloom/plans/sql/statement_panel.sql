-- Twelve levels and seven ratios per company and year.
-- uses: level_cells, growth_series
SELECT levels.*,
       if(total_assets = 0, 0 * net_income, net_income / total_assets) AS roa,
       if(equity = 0, 0 * net_income, net_income / equity) AS roe,
       if(total_assets = 0, 0 * total_debt, total_debt / total_assets) AS debt_ratio,
       if(current_liabilities = 0, 0 * current_assets, current_assets / current_liabilities) AS current_ratio,
       if(revenue = 0, 0 * gross_profit, gross_profit / revenue) AS gross_margin,
       if(revenue = 0, 0 * net_income, net_income / revenue) AS net_profit_margin,
       revenue_growth
FROM (SELECT symbol, year, metric, value FROM level_cells) PIVOT (
    max(value) FOR metric IN (
        revenue, cost_of_goods_sold, gross_profit, financial_profit, other_profit, profit_before_tax,
        net_income, current_assets, total_assets, current_liabilities, total_debt, equity
    )
) AS levels
JOIN growth_series USING (symbol, year)
