-- Means over each labelled company's first four scaled vectors.
-- uses: scaled_panel, stored_assignments
SELECT *
FROM (
    SELECT symbol, ['Healthy', 'Normal', 'Risky'][cluster + 1] AS label, feature, z
    FROM scaled_panel JOIN stored_assignments USING (symbol)
    WHERE cluster BETWEEN 0 AND 2
    QUALIFY dense_rank() OVER (PARTITION BY symbol ORDER BY block = 'ratio', year) <= 4
) PIVOT (
    avg(z) FOR feature IN (
        roa, roe, gross_margin, net_profit_margin, revenue_growth, net_income, gross_profit, debt_ratio,
        current_ratio, revenue
    )
)
