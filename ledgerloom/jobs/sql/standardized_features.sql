-- Each company's mean unscaled features, standardized across companies.
-- uses: statement_panel
WITH features AS (
    SELECT symbol, roa, roe, gross_margin, net_profit_margin, revenue_growth, net_income, gross_profit,
           debt_ratio, current_ratio, revenue
    FROM statement_panel
)
SELECT symbol,
       (COLUMNS(* EXCLUDE (symbol)) - avg(COLUMNS(* EXCLUDE (symbol))) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (symbol))) OVER (), 0), 1) AS '\0'
FROM (SELECT symbol, avg(COLUMNS(* EXCLUDE (symbol))) AS '\0' FROM features GROUP BY symbol)
