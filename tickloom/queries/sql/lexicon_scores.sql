-- The table `texts` with the sign of the total weight of the words in each row's text.
WITH totals AS (
    SELECT ticker, ingest_seq, sum(weight) AS total
    FROM (SELECT ticker, ingest_seq, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM texts)
    JOIN sentiment_terms ON term = lower(word)
    GROUP BY ticker, ingest_seq
)
SELECT texts.*,
       CASE WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative' ELSE 'neutral' END
           AS sentiment_label,
       sign(coalesce(total, 0))::DOUBLE AS sentiment_score
FROM texts LEFT JOIN totals USING (ticker, ingest_seq)
