-- The winning line of each company, level and year: newest crawl, then first line.
-- uses: classified_lines
SELECT symbol, level AS metric, year, value, line_no, crawled_date
FROM classified_lines
WHERE level IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, level, year ORDER BY crawled_date DESC, line_no) = 1
