-- Each article's finite score and valid publication time.
SELECT symbol, if(isfinite(sentiment_score), sentiment_score, NULL) AS score,
       CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4} \d\d:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(date, ['%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) END AS published
FROM news_articles
