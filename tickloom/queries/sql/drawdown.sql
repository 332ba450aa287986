SELECT ingest_seq, ticker, date, drawdown FROM {feed_accounts}
