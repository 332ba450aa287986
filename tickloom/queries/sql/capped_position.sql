SELECT ingest_seq, ticker, date, position_weight FROM {feed_accounts}
