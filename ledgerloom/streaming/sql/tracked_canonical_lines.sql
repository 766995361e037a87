-- The winning lines once everything has arrived, with the number of lines that competed.
-- uses: canonical_lines, classified_lines
SELECT *
FROM canonical_lines
JOIN (SELECT symbol, level AS metric, year, count(*) AS lines_seen FROM classified_lines GROUP BY ALL)
USING (symbol, metric, year)
