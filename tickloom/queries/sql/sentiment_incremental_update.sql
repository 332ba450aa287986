WITH first_load AS (SELECT * FROM raw_news WHERE loaded_at < TIMESTAMPTZ '2023-07-01 00:00:00Z'),
earlier AS (WITH raw_news AS (SELECT * FROM first_load) SELECT * FROM {daily_sentiment})
SELECT daily.*, coalesce(earlier.sent_count, 0) AS earlier_count
FROM {daily_sentiment} AS daily LEFT JOIN earlier USING (ticker, date)
