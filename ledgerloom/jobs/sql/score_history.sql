-- Each company's Altman score on each of its crawl days, over the lines crawled until then.
-- uses: classified_lines
WITH usable AS (SELECT * FROM classified_lines WHERE level IS NOT NULL AND year IS NOT NULL),
days AS (
    SELECT symbol, crawled_date AS valid_from,
           lead(crawled_date) OVER (PARTITION BY symbol ORDER BY crawled_date) AS valid_to
    FROM (SELECT DISTINCT symbol, crawled_date FROM usable)
),
winners AS (
    SELECT symbol, valid_from, valid_to, level, year, value,
           max(year) OVER (PARTITION BY symbol, valid_from) AS latest_year
    FROM days JOIN usable USING (symbol)
    WHERE crawled_date <= valid_from
    QUALIFY row_number() OVER (PARTITION BY symbol, valid_from, level, year ORDER BY crawled_date DESC, line_no) = 1
),
scored AS (
    SELECT *,
           1.2 * ((current_assets - current_liabilities) / nullif(total_assets, 0))
           + 1.4 * (equity / nullif(total_assets, 0)) + 3.3 * (profit_before_tax / nullif(total_assets, 0))
           + 0.6 * (equity / nullif(total_debt, 0)) + revenue / nullif(total_assets, 0) AS z
    FROM (SELECT * EXCLUDE (year, value), if(year = latest_year, value, 0) AS value FROM winners) PIVOT (
        sum(value) FOR level IN (
            revenue, profit_before_tax, current_assets, total_assets, current_liabilities, total_debt, equity
        )
    )
)
SELECT symbol, valid_from, valid_to, latest_year AS year, round(z, 2) AS z_score,
       round(CASE WHEN z > 2.99 THEN least(100, 70 + 10 * (z - 2.99))
                  WHEN z > 1.81 THEN 40 + 25 * (z - 1.81)
                  WHEN z <= 1.81 THEN greatest(1, 22 * z) END, 2) AS health_score,
       CASE WHEN z > 2.99 THEN 'Low' WHEN z > 1.81 THEN 'Moderate' WHEN z <= 1.81 THEN 'High' END AS risk_level
FROM scored
