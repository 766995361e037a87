-- The panel rows of the example symbols.
-- uses: statement_panel
SELECT * FROM statement_panel WHERE symbol IN ('ZOVA9', 'ZOVA9', 'NOSUCH')
