SELECT ticker, date, exec_cost_bps FROM {strategy_steps}
