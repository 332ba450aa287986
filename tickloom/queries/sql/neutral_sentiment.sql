SELECT *, 'neutral' AS sentiment_label, 0e0 AS sentiment_score FROM {clean_news}
