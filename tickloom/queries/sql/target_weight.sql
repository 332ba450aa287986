SELECT ticker, date, target_weight_raw FROM {strategy_steps}
