-- The panel rows of each requested company, with its name and its three ratings.
-- uses: statement_panel, altman_health_score, risk_assessment, batch_scores
SELECT request_no::INTEGER AS request_no, symbol, published.name, panel.* EXCLUDE (symbol),
       altman.z_score, altman.health_score, altman.risk_level, overall_risk,
       published.health_score AS published_score, published.risk_level AS published_risk_level
FROM unnest(['ZOVA9', 'C2BW8', 'NOSUCH', 'N48GH', 'zova9', 'ZOVA9']) WITH ORDINALITY AS requests(symbol, request_no)
JOIN statement_panel AS panel USING (symbol)
JOIN altman_health_score AS altman USING (symbol)
JOIN risk_assessment USING (symbol)
JOIN batch_scores AS published USING (symbol)
