-- The companies that have a panel.
-- uses: statement_panel, company_names
SELECT symbol, coalesce(names.name, symbol) AS name, names.name IS NOT NULL AS named,
       min(year) AS first_year, max(year) AS latest_year, count(*)::INTEGER AS years
FROM statement_panel LEFT JOIN company_names AS names USING (symbol)
GROUP BY ALL
