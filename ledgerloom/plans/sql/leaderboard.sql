-- The 20 healthiest companies.
-- uses: altman_health_score, latest_panel, company_names
SELECT (row_number() OVER (ORDER BY health_score DESC, symbol))::INTEGER AS rank,
       symbol, coalesce(name, symbol) AS name, health_score, risk_level, roa, roe, debt_ratio, current_ratio
FROM altman_health_score JOIN latest_panel USING (symbol) LEFT JOIN company_names USING (symbol)
WHERE health_score IS NOT NULL
QUALIFY rank <= 20
