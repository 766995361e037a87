-- Rule-labelled filings with standardized ratios and news features.
-- uses: filing_ratios, news_statistics
WITH joined AS (
    SELECT * FROM filing_ratios LEFT JOIN news_statistics USING (symbol)
), features AS (
    SELECT * EXCLUDE (symbol, date, revenue, profit, assets, liabilities, news_date_min, news_date_max) FROM joined
), scaled AS (
    SELECT line_no,
           (COLUMNS(* EXCLUDE (line_no)) - avg(COLUMNS(* EXCLUDE (line_no))) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (line_no))) OVER (), 0), 1) AS '\0'
    FROM features
)
SELECT line_no, symbol, date, revenue, profit, assets, liabilities, scaled.* EXCLUDE (line_no),
       news_date_min, news_date_max,
       if(joined.current_ratio > 1.5 AND joined.debt_to_equity < 2 AND joined.return_on_assets > 0.05
          AND joined.profit_margin > 0.1, 1, 0) AS is_healthy,
       if(joined.profit_margin > 0.5 OR joined.asset_turnover > 10 OR joined.news_sentiment_score_std > 2, 1, 0)
           AS is_fraud
FROM joined JOIN scaled USING (line_no)
