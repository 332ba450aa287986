SELECT ingest_seq, ticker, date, turnover FROM {feed_accounts}
