-- Latest key ratios beside the mean and median of the industry.
-- uses: benchmark_comparison, last_master_entries
SELECT *, count(company_value) OVER industry AS peers, avg(company_value) OVER industry AS industry_mean,
       median(company_value) OVER industry AS industry_median
FROM (
    SELECT symbol, metric, coalesce(category, 'Unknown') AS category, company_value
    FROM benchmark_comparison LEFT JOIN last_master_entries USING (symbol)
)
WINDOW industry AS (PARTITION BY category, metric)
