-- The winning lines when labels are looked up letter for letter.
-- uses: classified_lines
SELECT symbol, metric, year, value, line_no
FROM classified_lines JOIN metric_labels USING (label)
WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, metric, year ORDER BY crawled_date DESC, line_no) = 1
