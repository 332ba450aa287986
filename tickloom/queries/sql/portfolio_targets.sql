SELECT ticker, date, close, ret_1d, regime, alpha_combined,
       liquidity_ok, target_weight_raw, exec_cost_bps
FROM {strategy_steps}
