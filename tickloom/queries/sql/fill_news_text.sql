SELECT ingest_seq, ticker, title, description, article_url, id FROM {normalised_news}
