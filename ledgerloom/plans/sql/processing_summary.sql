-- What became of every company and line.
-- uses: classified_lines, canonical_lines
SELECT count(DISTINCT line.symbol) AS companies_found,
       count(DISTINCT kept.symbol) AS companies_processed,
       count(DISTINCT (kept.symbol, kept.year)) FILTER (kept.symbol IS NOT NULL) AS company_years,
       count(*) AS total_lines,
       count(*) FILTER (level IS NULL) AS unmapped_lines,
       count(level) FILTER (line.year IS NULL) AS bad_year_lines,
       count(level) FILTER (line.year IS NOT NULL AND kept.symbol IS NULL) AS superseded_lines,
       count(kept.symbol) AS kept_lines
FROM classified_lines AS line LEFT JOIN canonical_lines AS kept USING (line_no)
