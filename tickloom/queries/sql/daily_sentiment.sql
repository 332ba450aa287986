SELECT ticker, date,
       avg(sentiment_score) AS sent_mean, sum(sentiment_score) AS sent_sum, count(*) AS sent_count
FROM {score_news}
GROUP BY ticker, date
