-- Chart points, with levels in millions and ratios in percent.
-- uses: statement_panel
SELECT symbol, year, points.*
FROM statement_panel, LATERAL (VALUES
    ('financial', 'Total Assets', total_assets / 1e6),
    ('financial', 'Total Liabilities', total_debt / 1e6),
    ('financial', 'Total Equity', equity / 1e6),
    ('financial', 'Revenue', revenue / 1e6),
    ('financial', 'Gross Profit', gross_profit / 1e6),
    ('financial', 'Net Income', net_income / 1e6),
    ('ratios', 'Current Ratio', current_ratio * 100),
    ('ratios', 'Debt Ratio', debt_ratio * 100),
    ('ratios', 'Roa', roa * 100),
    ('ratios', 'Roe', roe * 100),
    ('growth', 'Revenue Growth', revenue_growth * 100),
    ('growth', 'Gross Margin', gross_margin * 100),
    ('growth', 'Net Profit Margin', net_profit_margin * 100)
) AS points(category, series, value)
