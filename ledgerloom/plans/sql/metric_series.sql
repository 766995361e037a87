-- Unscaled series of the three metric groups.
-- uses: statement_panel
SELECT symbol, year,
       CASE WHEN metric IN ('revenue', 'gross_profit', 'net_income', 'profit_before_tax') THEN 'financial'
            WHEN metric = 'revenue_growth' THEN 'growth'
            ELSE 'ratios' END AS metric_group,
       metric, value
FROM statement_panel UNPIVOT INCLUDE NULLS (
    value FOR metric IN (
        revenue, gross_profit, net_income, profit_before_tax,
        roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin, revenue_growth
    )
)
