SELECT ingest_seq, ticker, date, nav, position_weight, turnover, trade_cost, strategy_ret_1d,
       drawdown, if(date < DATE '2023-07-01', 1, 2) AS run_no
FROM {feed_accounts}
