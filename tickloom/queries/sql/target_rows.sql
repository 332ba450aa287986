SELECT ingest_seq, ticker, date, close, ret_1d, target_weight_raw, exec_cost_bps FROM target_feed
