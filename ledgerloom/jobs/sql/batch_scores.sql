-- The published health score and finite ratios of each company.
-- uses: latest_snapshot, company_names
WITH scored AS (
    SELECT *,
           if(total_assets = 0, 0,
              (1.2 * (current_assets - current_liabilities) + 1.4 * net_income
               + 3.3 * coalesce(profit_before_tax, 0) + revenue) / total_assets)
           + if(total_debt = 0, 0, 0.6 * (total_assets - total_debt) / total_debt) AS z,
           round(greatest(0, least(100, CASE WHEN z > 2.99 THEN 70 + 30 * (z - 2.99) / 2.01
                                             WHEN z > 1.81 THEN 40 + 30 * (z - 1.81) / 1.18
                                             ELSE 40 * z / 1.81 END)), 2) AS health_score
    FROM latest_snapshot
)
SELECT symbol, coalesce(name, symbol) AS name, year, health_score,
       CASE WHEN health_score >= 70 THEN 'Low' WHEN health_score >= 40 THEN 'Moderate' ELSE 'High' END AS risk_level,
       roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin,
       if(isfinite(revenue_growth), revenue_growth, 0) AS revenue_growth
FROM scored LEFT JOIN company_names USING (symbol)
