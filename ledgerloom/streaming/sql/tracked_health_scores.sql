-- The named Altman scores once everything has arrived.
-- uses: altman_health_score, company_names
SELECT symbol, coalesce(name, symbol) AS name, year, z_score, health_score, risk_level
FROM altman_health_score LEFT JOIN company_names USING (symbol)
