SELECT panel.*,
       coalesce(sent_mean, 0) AS sent_mean,
       coalesce(sent_sum, 0) AS sent_sum,
       coalesce(sent_count, 0) AS sent_count
FROM {returns_panel} AS panel LEFT JOIN {daily_sentiment} USING (ticker, date)
