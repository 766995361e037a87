-- Non-zero ratios more than 5 robust deviations from the market's median or the company's own.
-- uses: statement_panel
WITH compared AS (
    SELECT symbol, year, metric, value,
           if(count(*) OVER market >= 20, median(value) OVER market, NULL) AS market_median,
           if(count(*) OVER market >= 20,
              (quantile_cont(value, 0.75) OVER market - quantile_cont(value, 0.25) OVER market) / 1.349,
              NULL) AS market_spread,
           median(value) OVER own AS own_median,
           mad(value) OVER own / 0.6745 AS own_spread,
           count(*) OVER own AS years
    FROM statement_panel UNPIVOT (
        value FOR metric IN (roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin, revenue_growth)
    )
    WHERE value <> 0
    WINDOW market AS (PARTITION BY year, metric), own AS (PARTITION BY symbol, metric)
)
SELECT symbol, year, metric, value, market_median,
       (value - market_median) / nullif(market_spread, 0) AS market_score,
       own_median,
       if(years >= 3, (value - own_median) / nullif(greatest(own_spread, market_spread), 0), NULL) AS history_score,
       CASE WHEN abs(market_score) > 5 AND abs(history_score) > 5 THEN 'both'
            WHEN abs(market_score) > 5 THEN 'market'
            WHEN abs(history_score) > 5 THEN 'history' END AS reason
FROM compared
WHERE reason IS NOT NULL
