-- Each company's first panel row.
-- uses: statement_panel
SELECT * FROM statement_panel QUALIFY year = min(year) OVER (PARTITION BY symbol)
