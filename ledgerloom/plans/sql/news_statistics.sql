-- Each company's sentiment and the period of its news.
-- uses: typed_news
SELECT symbol, avg(score) AS news_sentiment_score_mean, stddev_samp(score) AS news_sentiment_score_std,
       count(score) AS news_sentiment_score_count, min(published) AS news_date_min, max(published) AS news_date_max
FROM typed_news GROUP BY symbol
