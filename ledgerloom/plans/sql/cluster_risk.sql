-- The risk that each company's stored cluster predicts.
-- uses: latest_panel, stored_assignments
SELECT symbol, cluster,
       CASE cluster WHEN 0 THEN 'Low' WHEN 1 THEN 'Moderate' WHEN 2 THEN 'High' ELSE 'Unknown' END AS prediction
FROM latest_panel FULL JOIN stored_assignments USING (symbol)
