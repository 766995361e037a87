-- The records of each company's statement document.
SELECT symbol, row_number() OVER (PARTITION BY symbol, crawled_date ORDER BY line_no) AS record_no,
       nullif(metric, '') AS metric, nullif(year, '') AS year, nullif(value, '') AS value, crawled_date
FROM statement_lines
QUALIFY crawled_date = max(crawled_date) OVER (PARTITION BY symbol)
