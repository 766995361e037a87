-- Figures that differ between their earliest and latest crawl.
-- uses: classified_lines
WITH daily AS (
    SELECT * FROM classified_lines
    WHERE level IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, level, year, crawled_date ORDER BY line_no) = 1
), spans AS (
    SELECT symbol, level AS metric, year, min(crawled_date) AS first_date, max(crawled_date) AS last_date,
           count(*) AS crawls,
           first(value ORDER BY crawled_date) AS first_value, last(value ORDER BY crawled_date) AS last_value
    FROM daily GROUP BY ALL
)
SELECT *, (last_value - first_value) / nullif(abs(first_value), 0) AS relative_change
FROM spans WHERE first_value <> last_value
