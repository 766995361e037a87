-- Each company's latest panel row.
-- uses: statement_panel
SELECT * FROM statement_panel QUALIFY year = max(year) OVER (PARTITION BY symbol)
