WITH panel AS (SELECT ticker, date, close FROM {returns_panel}),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM panel GROUP BY ticker)
SELECT ticker,
       CASE WHEN close IS NOT NULL THEN 'matched'
            WHEN first_date IS NULL THEN 'no_prices'
            WHEN date NOT BETWEEN first_date AND last_date THEN 'outside_history'
            WHEN isodow(date) > 5 THEN 'weekend'
            ELSE 'no_bar' END AS outcome,
       count(*) AS articles, sum(sentiment_score) AS score_sum,
       count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS share
FROM {score_news} LEFT JOIN panel USING (ticker, date) LEFT JOIN spans USING (ticker)
GROUP BY ticker, outcome
