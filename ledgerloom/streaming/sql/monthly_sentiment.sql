-- News volume and sentiment per company and month.
-- uses: typed_news
SELECT symbol, date_trunc('month', published)::DATE AS month, count(*) AS articles, count(score) AS scored,
       avg(score) AS mean_score, stddev_samp(score) AS std_score, coalesce(std_score > 2, false) AS volatile
FROM typed_news WHERE published IS NOT NULL GROUP BY 1, 2
