-- The Altman score of every panel row.
-- uses: statement_panel
WITH terms AS (
    SELECT symbol, year,
           (current_assets - current_liabilities) / nullif(total_assets, 0) AS x1,
           equity / nullif(total_assets, 0) AS x2,
           profit_before_tax / nullif(total_assets, 0) AS x3,
           equity / nullif(total_debt, 0) AS x4,
           revenue / nullif(total_assets, 0) AS x5,
           1.2 * x1 + 1.4 * x2 + 3.3 * x3 + 0.6 * x4 + x5 AS z
    FROM statement_panel
)
SELECT symbol, year,
       round(x1, 4) AS working_capital_ratio, round(x2, 4) AS retained_earnings_ratio,
       round(x3, 4) AS ebit_ratio, round(x4, 4) AS equity_to_debt_ratio, round(x5, 4) AS sales_ratio,
       round(z, 2) AS z_score,
       round(CASE WHEN z > 2.99 THEN least(100, 70 + 10 * (z - 2.99))
                  WHEN z > 1.81 THEN 40 + 25 * (z - 1.81)
                  WHEN z <= 1.81 THEN greatest(1, 22 * z) END, 2) AS health_score,
       CASE WHEN z > 2.99 THEN 'Low' WHEN z > 1.81 THEN 'Moderate' WHEN z <= 1.81 THEN 'High' END AS risk_level,
       CASE WHEN z > 2.99 THEN 'Safe' WHEN z > 1.81 THEN 'Grey' WHEN z <= 1.81 THEN 'Distress' END AS zone
FROM terms
