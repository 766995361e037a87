-- The profiles of the companies that have a stored cluster.
-- uses: company_features, stored_assignments
SELECT * EXCLUDE (filled) FROM stored_assignments JOIN company_features USING (symbol) WHERE cluster IS NOT NULL
