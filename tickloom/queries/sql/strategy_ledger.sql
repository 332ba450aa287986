SELECT ticker, date, close, ret_1d, target_weight_raw, exec_cost_bps,
       nav, position_weight, turnover, trade_cost, strategy_ret_1d
FROM {strategy_accounts}
