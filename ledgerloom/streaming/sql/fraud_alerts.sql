-- The filings that meet a fraud rule on their own.
-- uses: unfilled_filing_ratios, news_statistics
SELECT line_no, symbol, date, profit_margin, asset_turnover, news_sentiment_score_std AS news_std,
       coalesce(profit_margin > 0.5, false) AS high_margin, coalesce(asset_turnover > 10, false) AS high_turnover,
       coalesce(news_std > 2, false) AS volatile_news
FROM unfilled_filing_ratios LEFT JOIN news_statistics USING (symbol)
WHERE high_margin OR high_turnover OR volatile_news
