-- Rule-based risks, trends and explanations.
-- uses: latest_panel, earliest_panel
WITH rated AS (
    SELECT symbol, year, debt_ratio, current_ratio, roa, roe,
           CASE WHEN debt_ratio <= 0.6 THEN 'Low' WHEN debt_ratio <= 0.8 THEN 'Moderate'
                WHEN debt_ratio > 0.8 THEN 'High' END AS debt_risk,
           CASE WHEN current_ratio >= 1.5 THEN 'Low' WHEN current_ratio >= 1 THEN 'Moderate'
                WHEN current_ratio < 1 THEN 'High' END AS liquidity_risk,
           CASE WHEN roa >= 0.05 THEN 'Low' WHEN roa >= 0 THEN 'Moderate'
                WHEN roa < 0 THEN 'High' END AS profitability_risk
    FROM latest_panel
)
SELECT rated.*,
       CASE len([risk FOR risk IN [debt_risk, liquidity_risk, profitability_risk] IF risk = 'High'])
            WHEN 0 THEN 'Low' WHEN 1 THEN 'Moderate' ELSE 'High' END AS overall_risk,
       if(rated.debt_ratio > start.debt_ratio, 'increasing', 'decreasing') AS debt_ratio_trend,
       if(rated.current_ratio > start.current_ratio, 'increasing', 'decreasing') AS current_ratio_trend,
       if(rated.roa > start.roa, 'improving', 'declining') AS roa_trend,
       CASE debt_risk
            WHEN 'Low' THEN 'Debt is at most 60% of assets.'
            WHEN 'Moderate' THEN 'Debt is between 60% and 80% of assets, which leaves little room to borrow.'
            WHEN 'High' THEN 'Debt exceeds 80% of assets, so a small loss can wipe out the equity.'
       END AS debt_explanation,
       CASE liquidity_risk
            WHEN 'Low' THEN 'Current assets cover short-term debt at least one and a half times.'
            WHEN 'Moderate' THEN 'Current assets cover short-term debt with a thin margin.'
            WHEN 'High' THEN 'Current assets do not cover short-term debt.'
       END AS liquidity_explanation,
       CASE profitability_risk
            WHEN 'Low' THEN 'Assets earn at least 5% a year.'
            WHEN 'Moderate' THEN 'Assets earn less than 5% a year.'
            WHEN 'High' THEN 'The return on assets is negative.'
       END AS profitability_explanation
FROM rated JOIN earliest_panel AS start USING (symbol)
