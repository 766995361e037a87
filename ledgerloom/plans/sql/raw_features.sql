-- Each company's mean z-score of the ten model features, with gaps.
-- uses: scaled_panel
SELECT *
FROM (SELECT symbol, feature, z FROM scaled_panel) PIVOT (
    avg(z) FOR feature IN (
        roa, roe, gross_margin, net_profit_margin, revenue_growth, net_income, gross_profit, debt_ratio,
        current_ratio, revenue
    )
)
