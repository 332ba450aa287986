SELECT ingest_seq, ticker, date, strategy_ret_1d FROM {feed_accounts}
