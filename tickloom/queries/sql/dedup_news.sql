SELECT ingest_seq, ticker, id, title
FROM {normalised_news}
QUALIFY row_number() OVER (PARTITION BY ticker, id ORDER BY ingest_seq) = 1
