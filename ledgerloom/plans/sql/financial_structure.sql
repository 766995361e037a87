-- Latest assets and funding in three parts each.
-- uses: latest_panel
SELECT symbol, year, parts.*
FROM latest_panel, LATERAL (VALUES
    ('Assets', 'Current Assets', current_assets),
    ('Assets', 'Fixed Assets', 0),
    ('Assets', 'Other Assets', total_assets - current_assets),
    ('Liabilities & Equity', 'Current Liabilities', current_liabilities),
    ('Liabilities & Equity', 'Long-term Debt', total_debt - current_liabilities),
    ('Liabilities & Equity', 'Equity', equity)
) AS parts(side, component, amount)
