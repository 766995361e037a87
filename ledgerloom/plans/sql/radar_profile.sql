-- The ten values of each company's radar chart.
-- uses: company_indicators
SELECT symbol, axes.*
FROM company_indicators, LATERAL (VALUES
    ('Profitability', 'roa', roa),
    ('Profitability', 'roe', roe),
    ('Profitability', 'gross_margin', gross_margin),
    ('Profitability', 'net_profit_margin', net_profit_margin),
    ('Liquidity', 'current_ratio', current_ratio),
    ('Liquidity', 'quick_ratio', 0),
    ('Leverage', 'debt_ratio', debt_ratio),
    ('Leverage', 'debt_to_equity', debt_to_equity),
    ('Growth', 'revenue_growth', revenue_growth),
    ('Growth', 'profit_growth', profit_growth)
) AS axes(category, metric, value)
