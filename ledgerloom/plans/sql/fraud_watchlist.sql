-- Companies with a filing that meets a fraud rule.
-- uses: filing_ratios, news_statistics, altman_health_score, company_names
WITH judged AS (
    SELECT *, coalesce(news_sentiment_score_std > 2, false) AS volatile_news,
           profit_margin > 0.5 OR asset_turnover > 10 OR volatile_news AS flagged
    FROM filing_ratios LEFT JOIN news_statistics USING (symbol)
)
SELECT symbol, coalesce(name, symbol) AS name, count(*) AS filings, count(*) FILTER (flagged) AS flagged_filings,
       count(*) FILTER (profit_margin > 0.5) AS high_margin_filings,
       count(*) FILTER (asset_turnover > 10) AS high_turnover_filings,
       volatile_news, max(date) FILTER (flagged) AS last_flagged, health_score, risk_level
FROM judged LEFT JOIN altman_health_score USING (symbol) LEFT JOIN company_names USING (symbol)
GROUP BY ALL
HAVING flagged_filings > 0
