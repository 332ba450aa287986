SELECT id, label, coalesce(lower(label), 'neutral') AS sentiment_label,
       CASE WHEN contains(sentiment_label, 'positive') THEN 1e0
            WHEN contains(sentiment_label, 'negative') THEN -1e0
            ELSE 0e0 END AS sentiment_score
FROM news_labels
