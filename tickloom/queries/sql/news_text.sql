SELECT ingest_seq, ticker, date, title || '. ' || coalesce(description, '') AS text FROM {clean_news}
