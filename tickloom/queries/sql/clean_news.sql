SELECT *
FROM {normalised_news}
QUALIFY row_number() OVER (PARTITION BY ticker, id ORDER BY ingest_seq) = 1 AND date IS NOT NULL
