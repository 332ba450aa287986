SELECT ingest_seq, ticker, date, published_utc FROM {normalised_news}
