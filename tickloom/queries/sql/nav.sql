SELECT ingest_seq, ticker, date, nav FROM {feed_accounts}
