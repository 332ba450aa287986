SELECT ingest_seq, ticker, date, nav, position_weight, turnover, trade_cost, strategy_ret_1d
FROM {feed_accounts}
