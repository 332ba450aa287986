SELECT ingest_seq, ticker, date, trade_cost FROM {feed_accounts}
