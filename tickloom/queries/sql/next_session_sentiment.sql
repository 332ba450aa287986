WITH closes AS (
    SELECT ticker, date AS bar_date,
           timezone('UTC', timezone('America/New_York', date + TIME '16:00')) AS closes_at
    FROM {clean_market}
),
assigned AS (
    SELECT news.ticker, bar_date, news.date AS published_on, sentiment_score
    FROM (SELECT * FROM {score_news} JOIN {clean_news} USING (ingest_seq, ticker, date)) AS news
    ASOF JOIN closes ON news.ticker = closes.ticker AND news.published_utc <= closes.closes_at
)
SELECT panel.ticker, date,
       coalesce(avg(sentiment_score), 0) AS sent_mean,
       coalesce(sum(sentiment_score), 0) AS sent_sum,
       count(sentiment_score) AS sent_count,
       count(*) FILTER (published_on <> date) AS moved_count
FROM {returns_panel} AS panel
LEFT JOIN assigned ON assigned.ticker = panel.ticker AND bar_date = date
GROUP BY panel.ticker, date
