WITH texts AS (
    SELECT ingest_seq, ticker, id, date, title || '. ' || coalesce(description, '') AS text
    FROM {clean_news}
)
SELECT * FROM {lexicon_scores}
