-- For each of a company's years, every level that it reports in any year, with its growth.
-- uses: canonical_lines
WITH carried AS (
    SELECT symbol, year, metric, value,
           last_value(value IGNORE NULLS) OVER (PARTITION BY symbol, metric ORDER BY year) AS known
    FROM (SELECT DISTINCT symbol, year FROM canonical_lines)
    JOIN (SELECT DISTINCT symbol, metric FROM canonical_lines) USING (symbol)
    LEFT JOIN canonical_lines USING (symbol, year, metric)
)
SELECT symbol, year, metric, coalesce(value, 0) AS value,
       coalesce(known / nullif(lag(known) OVER (PARTITION BY symbol, metric ORDER BY year), 0) - 1, 0) AS growth
FROM carried
