-- Each article id once, with the lexicon's score and the score that all its labels agree on.
WITH agreed AS (
    SELECT id, min(sentiment_score)::INT AS true_score
    FROM {label_to_score}
    WHERE label IS NOT NULL
    GROUP BY id
    HAVING count(DISTINCT sentiment_score) = 1
)
SELECT id, date, true_score, sentiment_score::INT AS baseline_score
FROM {score_news} LEFT JOIN agreed USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1
