-- Each company's latest display row.
-- uses: display_panel
SELECT * FROM display_panel QUALIFY year = max(year) OVER (PARTITION BY symbol)
